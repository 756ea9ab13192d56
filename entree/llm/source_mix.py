"""Mix sources to target weights in blocks of words.

The words of each source are laid end to end and cut into blocks of one length. A source's target is a number
of slots; every slot goes to an output shard by hash, so that the shards' source counts are multinomial draws
that add up to the target exactly. Slots reach blocks through a pseudorandom permutation of the block indexes,
one for each source and seed, so that any share of a source is spread over all of it, and then meet the
documents by block index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from entree.llm.shared import SPACE_CLASS, let, running_start, words_of, written

#: Rounds of the shuffle of block indexes; neighbours stay together through each with a chance of one half.
ROUNDS = 32
CHUNK = 1024


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeat: int) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code point order, null last, take ``weights`` in turn and share the sum of all sizes by them.
    No target exceeds ``max_repeat`` times its source; what is above goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limits = totals.withColumns(
        {"weight": F.element_at(F.array(*map(F.lit, weights)), turn + 1), "limit": max_repeat * F.col("source_size")}
    )
    # Sources reach their limit in order of limit / weight; the level is what the rest get per unit of weight.
    filling = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    below = F.coalesce(F.sum("limit").over(filling.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(W.partitionBy()) - below) / F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing))
    free = F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))
    levels = limits.withColumn("level", level).withColumn("level", F.first(free, ignorenulls=True).over(W.partitionBy()))
    share = F.coalesce(F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")), F.col("limit").cast("double"))
    return levels.select("source", "source_size", share.alias("target"))


def shuffled(place: Column, n: Column, keys: Column) -> Column:
    """Where a swap-or-not shuffle of 0 to ``n`` - 1 puts ``place``; ``keys`` has a number from 0 up for each round.

    A round pairs all places by its key and swaps each pair or not, by hash, so that no two places ever meet.
    """

    def swap(at: Column, key: Column) -> Column:
        partner = F.pmod(key - at, n)
        return F.when(F.xxhash64(key, F.greatest(at, partner)) % 2 == 0, at).otherwise(partner)

    return F.aggregate(keys, place, swap)


def slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """One row per slot of the mix: (source, slot, pass, block, n_words, shard).

    A pass goes through all blocks of a source, a short one last; the last pass ends where the target is met,
    within a block.
    """
    words = F.round("target").cast("long")
    plan = targets.where(F.col("source_size") > 0).withColumns(
        {
            "n_blocks": F.ceil(F.col("source_size") / block_words),
            "n_whole": F.floor(F.col("source_size") / block_words),
            "full": F.floor(words / F.col("source_size")),
            "rest": words % F.col("source_size"),
            "shards": F.greatest(F.lit(1), F.ceil(F.sum("target").over(W.partitionBy()) / (block_words * shard_slots))),
        }
    )
    keys = F.array(*[F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source", F.lit(k)), 1) for k in range(ROUNDS)])
    plan = plan.withColumns({"keys": keys, "n_slots": F.col("full") * F.col("n_blocks") + F.ceil(F.col("rest") / block_words)})
    chunks = plan.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("n_slots") / CHUNK))))
    # With a number given, the few small rows are not put together in one task, which would make all slots.
    spread = chunks.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "chunk")
    first = F.col("chunk") * CHUNK
    each = spread.withColumn("slot", F.explode(F.sequence(first, first + (CHUNK - 1))))
    each = each.where(F.col("slot") < F.col("n_slots")).withColumns(
        {"pass": F.floor(F.col("slot") / F.col("n_blocks")), "rank": F.col("slot") % F.col("n_blocks")}
    )
    left = F.when(F.col("pass") == F.col("full"), F.col("rest") - F.col("rank") * block_words).otherwise(block_words)
    block = shuffled(F.col("rank"), F.greatest("n_whole", F.lit(1)), F.col("keys"))
    return each.select(
        "source", "slot", "pass",
        F.when(F.col("rank") < F.col("n_whole"), block).otherwise(F.col("rank")).alias("block"),
        F.least(left, F.lit(block_words)).alias("n_words"),
        F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), F.col("shards")).alias("shard"),
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeat: int = 3, block_words: int = 128, shard_slots: int = 65536, seed: int = 0
) -> DataFrame:
    """One row per row of ``docs``: its size in words, its source's size and target, and the pieces to take.

    ``pieces`` is an array of ``(pass, first_word, n_words, shard)``: in each pass a word is taken once at
    most, and there are ``max_repeat`` passes at most. Needs ``doc_id``, ``source`` and ``text``; returns
    ``doc_id``, ``text_hash``, ``source``, ``size``, ``source_size``, ``target`` and ``pieces``.

    Null, empty and blank texts have size 0 and no pieces. Null is a source of its own. Repeated rows take
    places of their own. The same rows and seed give the same mix, however they are partitioned.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select("doc_id", "source", F.xxhash64(text).alias("text_hash"), F.size(words_of(F.col("text"))).cast("long").alias("size"))
    sizes = written(sizes)
    targets = written(source_targets(sizes, weights, max_repeat).coalesce(1))
    placed = running_start(sizes, ["source"], "size", ["doc_id", "text_hash", "size"], "start")
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
    parts = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last))))
    # Slots multiply after their last shuffle, so that their number can't be told from its size: no broadcast.
    drawn = slots(targets, block_words, shard_slots, seed).withColumnRenamed("source", "_source").hint("merge")
    met = F.col("source").eqNullSafe(F.col("_source")) & (parts["block"] == drawn["block"])
    begin = F.greatest(F.col("start"), parts["block"] * block_words)
    end = F.least(F.col("start") + F.col("size"), parts["block"] * block_words + F.col("n_words"))
    piece = F.struct("pass", (begin - F.col("start")).alias("first_word"), (end - begin).alias("n_words"), "shard")
    taken = parts.join(drawn, met, "left").withColumn("piece", F.when(F.col("slot").isNotNull() & (end > begin), piece))
    row = ["doc_id", "text_hash", "source", "size", "start"]
    mixed = taken.groupBy(*row).agg(F.collect_list("piece").alias("pieces"))
    targets = targets.withColumnRenamed("source", "_source")
    return (
        mixed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "text_hash", "source", "size", "source_size", "target", F.sort_array("pieces").alias("pieces"))
    )


def taken_words(pieces: Column) -> Column:
    """How many words the pieces hold, repeats counted."""
    return F.aggregate(pieces, F.lit(0).cast("long"), lambda n, piece: n + piece["n_words"])


def unbroken(pieces: Column) -> Column:
    """Sorted pieces as runs of ``(pass, first_word, n_words)``: pieces that follow each other in one pass are one run."""

    def add(runs: Column, piece: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        follows = (last["pass"] == piece["pass"]) & (last["first_word"] + last["n_words"] == piece["first_word"])
        longer = F.struct(last["pass"].alias("pass"), last["first_word"].alias("first_word"), (last["n_words"] + piece["n_words"]).alias("n_words"))
        own = F.struct(*[piece[c].alias(c) for c in ("pass", "first_word", "n_words")])
        return F.when(follows, F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(own)))

    return F.aggregate(pieces, F.array().cast("array<struct<pass: bigint, first_word: bigint, n_words: bigint>>"), add)


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: a row for each unbroken run of words that one pass takes from a document.

    No text joins passages that don't follow each other. All columns of ``docs`` pass through. White space between
    the taken words stays as it was. Documents of which nothing is taken have no row; rows that repeat a ``doc_id``,
    source and text are one document, which takes what all of them would.
    """
    key = ["doc_id", "source", "text_hash"]
    plan = mix_sources(docs, **options).where(F.size("pieces") > 0).select(*key, unbroken(F.col("pieces")).alias("runs"))
    plan = plan.groupBy(*[F.col(c).alias(f"of_{c}") for c in key]).agg(F.flatten(F.collect_list("runs")).alias("runs"))
    # Columns of the table stay apart in one struct, so that no name can clash with those used here.
    rows = docs.select("doc_id", "source", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.struct(*docs.columns).alias("row"))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc_id")) & F.col("source").eqNullSafe(F.col("of_source"))
    rows = rows.dropDuplicates(key).join(plan, same & (F.col("text_hash") == F.col("of_text_hash")))
    units = F.split("row.text", rf"(?<={SPACE_CLASS})(?=[^\x20\x09-\x0D])")
    texts = let(
        F.filter(units, lambda u: u.rlike(r"[^\x20\x09-\x0D]")),
        lambda words: F.transform("runs", lambda r: F.array_join(F.slice(words, (r["first_word"] + 1).cast("int"), r["n_words"].cast("int")), "")),
    )
    rows = rows.select("row", F.explode(texts).alias("text"))
    return rows.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
