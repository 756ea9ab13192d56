"""Pack tokenized documents into sequences of one length with little padding.

Only the histogram of piece lengths is needed to plan the packs. It has one row per possible length, so the
plan is made in one place, while pieces are counted, ranked and placed by Spark.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entree.llm.shared import running_start, written
from entree.llm.token_ids import encoded


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int = 4096) -> DataFrame:
    """Token ids of every text in pieces of at most ``max_tokens``: (doc_id, start, length, doc_tokens, ids).

    A document is the ids of its whole text and then ``end_id``; a null text is empty. It is cut at every
    multiple of ``max_tokens``. ``ids`` are little-endian unsigned 32-bit integers. Repeated rows are
    documents of their own.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        for doc_ids, texts in encoded(batches, tokenizer, end_id):
            rows = [(k, at, len(ids) // 4, ids[4 * at : 4 * (at + max_tokens)]) for k, ids in enumerate(texts) for at in range(0, len(ids) // 4, max_tokens)]
            of, start, total, ids = map(list, zip(*rows))
            lengths = [len(x) // 4 for x in ids]
            columns = [doc_ids.take(pa.array(of)), pa.array(start, pa.int64()), pa.array(lengths, pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary")


def plan_packs(histogram: dict[int, int], max_tokens: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns of packs as (number of packs, [(length, pieces of it in each pack), ...]).

    Lengths are placed longest first, each into the packs with the most room. Packs of one pattern are only
    a count, which is split when there are fewer pieces than packs.
    """
    open_packs: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)  # by room left
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        for room in sorted((r for r in open_packs if r >= length), reverse=True):
            each = room // length
            for count, pattern in open_packs.pop(room):
                for copies, packs in ((each, min(count, left // each)), (left % each if left < count * each else 0, 1)):
                    if copies and packs:
                        open_packs[room - copies * length].append((packs, [*pattern, (length, copies)]))
                        count, left = count - packs, left - packs * copies
                if count:
                    open_packs[room].append((count, pattern))
            if not left:
                break
        each = max_tokens // length
        for copies, packs in ((each, left // each), (left % each, 1)):
            if copies and packs:
                open_packs[max_tokens - copies * length].append((packs, [(length, copies)]))
    return [pack for packs in open_packs.values() for pack in packs]


def assign_packs(pieces: DataFrame, max_tokens: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; ``length`` must be from 1 to ``max_tokens``.

    Pieces of one length are ranked, and each pattern takes a range of ranks. All columns pass through.
    Needs ``doc_id``, ``start``, ``length`` and ``doc_tokens`` to rank pieces in a fixed order.
    """
    spark = pieces.sparkSession
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places, taken, first_pack = [], defaultdict(int), 0
    for packs, pattern in plan_packs(histogram, max_tokens):
        offset = 0
        for length, copies in pattern:
            rank = taken[length]
            taken[length] += packs * copies
            places.append((length, rank, taken[length], copies, first_pack, offset))
            offset += length * copies
        first_pack += packs
    schema = "_length long, _from long, _to long, _copies long, _pack long, _offset long"
    places = spark.createDataFrame(places, schema)
    ranked = running_start(pieces.withColumn("_one", F.lit(1)), ["length"], "_one", ["doc_id", "start", "doc_tokens"], "_rank")
    found = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    at = F.col("_rank") - F.col("_from")
    return ranked.join(F.broadcast(places), found).select(
        *pieces.columns,
        (F.col("_pack") + F.floor(at / F.col("_copies"))).alias("sequence_id"),
        (F.col("_offset") + at % F.col("_copies") * F.col("length")).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, max_tokens: int = 4096) -> DataFrame:
    """Where every piece of every document goes, with the crc32 of its ids; see ``token_pieces``."""
    pieces = token_pieces(docs, tokenizer, end_id, max_tokens).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return assign_packs(written(pieces), max_tokens)
