"""Find documents whose sets of word n-grams overlap, with a grouped prefix join.

All n-grams stand in one global order, the rare ones first. Two sets of the wanted similarity share an n-gram
within their first few, their prefixes. Documents with the same size and prefix form one group, which is
joined to other groups once for all its members; then members are compared by their whole sets.

Before whole sets are compared, small signatures rule out pairs that can't be similar: every n-gram flips one bit, so
two signatures differ in no more bits than the sets have n-grams apart.

Links are only needed to tell which documents hang together. So each n-gram first links its documents to one
of them, and only documents that are still apart afterwards are paired with each other.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entree.llm.components import components
from entree.llm.shared import written

#: Frequencies of n-grams are counted in this many slots, by hash. They only order n-grams, so that two in
#: one slot cost time, not results.
SLOTS = 1 << 23
PARTS = 16
#: The columns of a short signature of 256 bits, which goes wherever a document may be paired.
SHORT = ["bits0", "bits1", "bits2", "bits3"]


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words; a shorter text is one run, a blank one none.

    Words are what stands between ASCII white space, with A-Z in lower case.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    if len(found) < words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(found), seed=1)], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), dtype=np.uint64, count=len(found))
    count = len(found) - words + 1
    mixed = hashes[:count].copy()
    for k in range(1, words):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += hashes[k : k + count]
    mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed * np.uint64(0xBF58476D1CE4E5B9))


def _texts(batches, size: int = 256):
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            yield part.column("doc_id"), part.column("text").to_pylist()


def added_tables(tables: Iterator[pa.RecordBatch], pack: Callable[[np.ndarray], bytes] = np.ndarray.tobytes) -> Iterator[pa.RecordBatch]:
    """The sum of one part's count tables, packed. They pass by in batches, so that memory doesn't grow with their number."""
    total = np.zeros(SLOTS // PARTS, dtype=np.uint32)
    for batch in tables:
        part = batch.column("part")[0].as_py()
        for counts in batch.column("counts"):
            planes = np.frombuffer(zlib.decompress(counts.as_py()), dtype=np.uint8).reshape(4, -1)
            total += np.ascontiguousarray(planes.T).view(np.uint32).ravel()
    yield pa.RecordBatch.from_pydict({"part": [part], "counts": [pack(total)]})


def packed_totals(rows: DataFrame, slots, pack: Callable[[np.ndarray], bytes]) -> bytes:
    """How often each slot occurs, packed part by part in the tasks; ``slots`` makes arrays of slots from a task's Arrow batches.

    Every task adds up its own rows, so that only tables of a fixed size are added and sent to the driver.
    """

    def count(batches):
        own = np.zeros(SLOTS, dtype=np.uint32)
        for found in slots(batches):
            np.add.at(own, found, 1)
        if own.any():
            # Bytes of one weight stand together, as most of the higher ones are zero.
            packed = [zlib.compress(part.view(np.uint8).reshape(-1, 4).T.tobytes(), 1) for part in np.split(own, PARTS)]
            yield pa.RecordBatch.from_pydict({"part": list(range(PARTS)), "counts": packed})

    def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from added_tables(tables, pack)

    parts = [pack(np.zeros(SLOTS // PARTS, dtype=np.uint32))] * PARTS
    for row in rows.mapInArrow(count, "part long, counts binary").groupBy("part").applyInArrow(add, "part long, counts binary").collect():
        parts[row["part"]] = bytes(row["counts"])
    return b"".join(parts)


def slot_totals(rows: DataFrame, slots) -> np.ndarray:
    """How often each slot occurs, as numbers; see ``packed_totals``."""
    return np.frombuffer(packed_totals(rows, slots, np.ndarray.tobytes), dtype=np.uint32)


def frequency_levels(docs: DataFrame, words: int) -> np.ndarray:
    """For each slot, 0 if it is as full as chance allows, else about the logarithm of what it holds beyond that."""

    def slots(batches):
        for _, texts in _texts(batches):
            yield (np.concatenate([shingles(text, words) for text in texts]) % SLOTS).astype(np.int64)

    total = slot_totals(docs.select("doc_id", "text"), slots)
    usual = total.mean() + 3 * math.sqrt(total.mean()) + 2
    # Part by part, as numbers with a fraction take twice the memory.
    return np.concatenate([np.ceil(np.log2(np.maximum(part - usual, 1))).astype(np.uint8) for part in np.split(total, PARTS)])


def signature(hashes: np.ndarray) -> bytes:
    """Bits that each n-gram flips by its hash: 1024, or as many as there are n-grams, rounded up to a power of two."""
    n_bits = max(1024, 1 << max(0, len(hashes) - 1).bit_length())
    return np.packbits(np.bincount((hashes & np.uint64(n_bits - 1)).astype(np.int64), minlength=n_bits) % 2 > 0, bitorder="little").tobytes()


def shortened(signatures: list[bytes]) -> np.ndarray:
    """The 256 bits of each signature that remain when its parts are put together, as four numbers (columns)."""
    folded = [np.bitwise_xor.reduce(np.frombuffer(bits, dtype=np.int64).reshape(-1, len(SHORT))) for bits in signatures]
    return np.array(folded, dtype=np.int64).reshape(-1, len(SHORT))


def differing_bits(a: bytes, b: bytes) -> int:
    """How many bits of two signatures differ. The halves of a longer one are put together until both are as long."""
    x, y = (np.frombuffer(bits, dtype=np.uint64) for bits in (a, b))
    while len(x) != len(y):
        x, y = (v if len(v) == min(len(x), len(y)) else v[: len(v) // 2] ^ v[len(v) // 2 :] for v in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_hash, signature, prefix_hash, prefix, *SHORT) of every document, with a prefix that serves ``percent``."""
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs, words))

    def scan(batches):
        for doc_ids, texts in _texts(batches):
            sizes, hashes, signatures, start_hashes, starts = [], [], [], [], []
            for text in texts:
                own = shingles(text, words)
                keep = len(own) - math.ceil(len(own) * percent / 100) + 1 if len(own) else 0
                order = np.argsort(levels.value[(own % SLOTS).astype(np.int64)], kind="stable")[:keep]
                sizes.append(len(own))
                hashes.append(xxhash.xxh3_128_digest(own.tobytes()))
                signatures.append(signature(own))
                starts.append(own[order].view(np.int64))
                start_hashes.append(xxhash.xxh3_128_digest(starts[-1].tobytes()))
            digests = [pa.array(x, pa.binary()) for x in (hashes, signatures, start_hashes)]
            columns = [doc_ids, pa.array(sizes, pa.int64()), *digests, pa.array(starts, pa.list_(pa.int64())), *shortened(signatures).T]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_hash", "signature", "prefix_hash", "prefix", *SHORT])

    kinds = "doc_id long, n_shingles long, set_hash binary, signature binary, prefix_hash binary, prefix array<long>"
    return docs.select("doc_id", "text").mapInArrow(scan, ", ".join([kinds, *(f"{c} long" for c in SHORT)]))


def id_slots(doc_ids: pa.Array) -> np.ndarray:
    """A slot for each id; null has that of 0."""
    ids = doc_ids.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64)
    return (ids * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(41)).astype(np.int64)


def packed_set(hashes: np.ndarray) -> bytes:
    """The upper 40 bits of sorted hashes, their first bytes apart as these compress well."""
    short = hashes >> np.uint64(24)
    return (short >> np.uint64(32)).astype(np.uint8).tobytes() + short.astype(np.uint32).tobytes()


def unpacked_set(packed: bytes) -> np.ndarray:
    n = len(packed) // 5
    upper = np.frombuffer(packed, dtype=np.uint8, count=n).astype(np.uint64)
    return upper << np.uint64(32) | np.frombuffer(packed[n:], dtype=np.uint32)


def ids_in(pairs: DataFrame) -> Broadcast:
    """A table of bits by ``id_slots`` that is set for every id in ``pairs``, of a fixed size."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    bits = packed_totals(ids, lambda batches: (id_slots(batch.column(0)) for batch in batches), lambda total: np.packbits(total > 0).tobytes())
    return pairs.sparkSession.sparkContext.broadcast(np.frombuffer(bits, dtype=np.uint8))


def possible_pairs(pairs: DataFrame, scanned: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose signatures in ``scanned`` don't rule out a similarity of ``percent``; it loses no similar pair."""
    wanted = ids_in(pairs)

    def keep(batches):
        listed = np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            yield batch.filter(pa.array(listed[id_slots(batch.column("doc_id"))]))

    def compare(batches):
        for batch in batches:
            sides = zip(*[batch.column(c).to_pylist() for c in ("n_a", "n_b", "signature_a", "signature_b")])
            hit = [(100 + percent) * differing_bits(x, y) <= (100 - percent) * (n_a + n_b) for n_a, n_b, x, y in sides]
            yield batch.select(["a", "b"]).filter(pa.array(hit, pa.bool_()))

    small = scanned.select("doc_id", "n_shingles", "signature")
    small = small.mapInArrow(keep, small.schema)
    sides = pairs.join(small.toDF("a", "n_a", "signature_a"), "a").join(small.toDF("b", "n_b", "signature_b"), "b")
    return sides.mapInArrow(compare, "a long, b long").distinct()


def similar_pairs(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of ids whose texts have ``100 * intersection >= percent * union`` n-grams.

    Only texts whose id may be in a pair, by a table of slots, are turned into sets and sent to their pairs.
    Sets of 40-bit hashes are compared, in which two n-grams of a pair of texts practically never coincide.
    """
    wanted = ids_in(pairs)

    def scan(batches):
        listed = np.unpackbits(wanted.value).astype(bool)
        for batch in batches:
            some = batch.filter(pa.array(listed[id_slots(batch.column("doc_id"))]))
            for doc_ids, texts in _texts([some]):
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array([packed_set(shingles(t, words)) for t in texts], pa.binary())], ["doc_id", "shingles"])

    def compare(batches):
        for batch in batches:
            hit = []
            for a, b in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
                x, y = sorted((unpacked_set(a), unpacked_set(b)), key=len)
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                hit.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(hit, pa.bool_()))

    sets = docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, shingles binary")
    sides = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return sides.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long").distinct()


def possible(n_a, at_a, n_b, at_b, percent: int):
    """Whether sets of these sizes can be similar if their first common n-gram has these places."""
    most = F.least(n_a - at_a, n_b - at_b)
    return 100 * most >= percent * (n_a + n_b - most)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    Documents are linked when their sets of ``words``-word n-grams have a Jaccard similarity of ``percent``
    or more; ``component_id`` is the smallest ``doc_id`` that links lead to, its own included. Null and blank
    texts have no n-grams and no links. Rows that repeat a ``doc_id`` are linked as one document; a null
    ``doc_id`` is linked with nothing.
    """
    docs = docs.select("doc_id", "text")
    scanned = written(prefixes(docs, words, percent))
    # Equal sets are one class; classes of equal size and prefix are one group. Both are named after their first document.
    filled = scanned.where("n_shingles > 0 and doc_id is not null")
    classes = written(filled.groupBy("n_shingles", "set_hash", "prefix_hash").agg(F.min("doc_id").alias("class_id"), *[F.min(c).alias(c) for c in SHORT]))
    groups = classes.groupBy("n_shingles", "prefix_hash").agg(F.min("class_id").alias("group_id"))
    members = classes.join(groups, ["n_shingles", "prefix_hash"]).select("class_id", "group_id", F.col("n_shingles").alias("n"), *SHORT)
    members = written(members)

    heads = filled.join(members.select(F.col("group_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    grams = heads.select(F.col("doc_id").alias("group_id"), F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("at", "gram"))
    # This holds for every n-gram. It makes both uses below ask for the same columns, so that prefixes are shuffled once.
    grams = grams.where("at < n")
    repeated = grams.groupBy("gram").count().where("count > 1").select("gram")
    shared = written(grams.join(repeated, "gram", "left_semi").select("gram", "at", "group_id", "n"))
    centres = shared.groupBy("gram").agg(F.min(F.struct("at", "group_id", "n")).alias("centre"))

    in_group = members.where("class_id <> group_id").select(F.col("class_id").alias("a"), F.col("group_id").alias("b"))
    # Each group is first compared with the one whose shared n-grams come first, which is most like the original.
    close = possible(F.col("n"), F.col("at"), F.col("centre.n"), F.col("centre.at"), percent)
    nearest = shared.join(centres, "gram").where((F.col("group_id") != F.col("centre.group_id")) & close).groupBy("group_id").agg(F.min("centre").alias("centre"))
    stars = written(nearest.select(F.col("group_id").alias("a"), F.col("centre.group_id").alias("b")).union(in_group))
    texts = docs.where("doc_id is not null")
    compared = lambda pairs: similar_pairs(written(possible_pairs(pairs, filled, percent)), texts, words, percent)
    links = written(compared(stars))

    joined = components(links)
    placed = members.join(joined.toDF("class_id", "joined"), "class_id", "left").withColumn("joined", F.coalesce("joined", "class_id"))
    placed = written(placed)
    # A group is a gram of its own at place 0, so that its members are paired as well.
    by_gram = shared.select("gram", "at", "group_id").join(placed, "group_id")
    by_group = placed.join(in_group.select(F.col("b").alias("group_id")).distinct(), "group_id")
    rows = by_gram.select("gram", "at", "class_id", "n", "joined", *SHORT).withColumn("kind", F.lit(0))
    rows = rows.union(by_group.select(F.col("group_id").alias("gram"), F.lit(0), "class_id", "n", "joined", *SHORT, F.lit(1)))
    apart = rows.groupBy("kind", "gram").agg(F.min("joined").alias("low"), F.max("joined").alias("high")).where("low < high")
    rows = written(rows.join(apart.select("kind", "gram"), ["kind", "gram"]))
    left, right = (rows.select("kind", "gram", *[F.col(c).alias(f"{c}_{side}") for c in ("class_id", "at", "n", "joined", *SHORT)]) for side in "ab")
    differing = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in SHORT), F.lit(0))
    meet = left.join(right, ["kind", "gram"]).where(
        (F.col("class_id_a") > F.col("class_id_b")) & (F.col("joined_a") != F.col("joined_b"))
        & possible(F.col("n_a"), F.col("at_a"), F.col("n_b"), F.col("at_b"), percent)
        & ((100 + percent) * differing <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
    )
    rest = written(meet.select(F.col("class_id_a").alias("a"), F.col("class_id_b").alias("b")).distinct())
    links = links.union(compared(rest))

    whole = components(links).toDF("class_id", "component_id")
    found = classes.join(whole, "class_id", "left").select("n_shingles", "set_hash", F.coalesce("component_id", "class_id").alias("component_id"))
    out = scanned.select("doc_id", "n_shingles", "set_hash").join(found, ["n_shingles", "set_hash"], "left")
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return out.select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, without those that resemble one with a smaller ``doc_id``."""
    groups = similar_documents(docs, words, percent)
    extra = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti")
