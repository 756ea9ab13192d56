"""Audit how far the sources of each language differ in their words, with bitsets of terms per group and count.

The kept terms of a language stand in blocks of 64. For each block, a group (one source of one language) has one
64-bit set for each count that occurs: the terms that it holds that often. The sets of two groups, ANDed, give
with their popcount how many terms have any two counts, so that a divergence is worked out once per pair of
counts. Terms that a group doesn't hold have no set; their share follows from the totals.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from entree.llm.shared import written

#: Bytes of a text outside terms become spaces and A-Z lower case: a term is a run of letters and non-ASCII characters.
TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: A task passes its counts on when it has this many.
HELD_COUNTS = 500_000
#: Sets are compared in parts of about this many pairs.
CELLS = 1 << 21


def count_terms(docs: DataFrame, language: str, group: str) -> DataFrame:
    """(lang, source, term, n, n_docs) for every term; the empty term counts the documents of each group."""

    def count(batches):
        held = defaultdict(lambda: (Counter(), Counter()))

        def rows():
            for (lang, source), (places, docs_with) in held.items():
                terms = list(docs_with)
                names = [pa.array([x] * len(terms), pa.string()) for x in (lang, source)]
                counts = [pa.array([c[t] for t in terms], pa.int64()) for c in (places, docs_with)]
                yield pa.RecordBatch.from_arrays([*names, pa.array(terms, pa.binary()).cast(pa.string()), *counts], ["lang", "source", "term", "n", "n_docs"])

        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
                terms = text.as_py().translate(TERM_BYTES).split()
                places, docs_with = held[lang, source]
                places.update(terms)
                docs_with.update({b"", *terms})
            if sum(len(c) for _, c in held.values()) > HELD_COUNTS:
                yield from rows()
                held.clear()
        yield from rows()

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((language, "lang"), (group, "source"), ("text", "text"))])
    counted = texts.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def share(n: str, total: str, n_terms: str):
    """The smoothed share of a term in billionths, as an exact integer from 1 up."""
    return F.expr(f"1 + (1000000000 * cast({n} + 2 as decimal(20, 0))) div greatest({total} + 2 * {n_terms}, 1)")


def divergence(p: str, q: str):
    """How much two shares differ: the square of their difference over their sum, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def joint_cells(rows: pa.Table) -> pa.Table:
    """(source_id, other_id, joint) of one block for its pairs of sources: what the terms that both hold add to the sum.

    Their divergence as if one of the two didn't hold them is taken off, since it is counted for every term.
    """
    rows = rows.sort_by("source_id")
    source, p, p_zero, terms = (rows.column(c).to_numpy() for c in ("source_id", "p", "p_zero", "terms"))
    terms = terms.view(np.uint64)
    apart = lambda a, b: (a - b) ** 2 // (a + b)
    step, found = max(1, CELLS // len(source)), []
    for start in range(0, len(source), step):
        both = np.bitwise_count(terms[start : start + step, None] & terms[None, start:])
        i, j = np.nonzero(both)
        n, i, j = both[i, j].astype(np.int64), i + start, j + start
        i, j, n = (x[source[i] < source[j]] for x in (i, j, n))
        value = n * (apart(p[i], p[j]) - apart(p[i], p_zero[j]) - apart(p_zero[i], p[j]) + apart(p_zero[i], p_zero[j]))
        pairs = pa.table({"source_id": source[i], "other_id": source[j], "joint": value})
        found.append(pairs.group_by(["source_id", "other_id"]).aggregate([("joint", "sum")]).rename_columns({"joint_sum": "joint"}))
    out = pa.concat_tables(found)
    return out.add_column(0, "lang", pa.array([rows.column("lang")[0].as_py()] * len(out), pa.string()))


def source_divergence(docs: DataFrame, language: str = "lang", group: str = "source", min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): which sources of a language differ most, and by which terms.

    Terms count when ``min_docs`` documents of the language or more hold them. Part ``pair`` compares each source
    with every other one of its language (``item``), part ``term`` with the whole language, for the ``top_terms``
    terms that it uses more than the language does. ``value`` is the divergence, ranked from the largest, then by item.

    Null language, source and text are empty strings. Groups without terms are compared like others. Repeated rows
    count each time. A language without kept terms gives only pairs, of value 0. An empty table gives no rows.
    """
    counts = written(count_terms(docs, language, group))
    totals = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs"))
    # Terms of like frequency share a block, as their sets are few then.
    ranked = totals.where(F.col("n_docs") >= min_docs).orderBy("lang", "n_lang", "term")
    kept = written(ranked.select("lang", "term", "n_lang", F.monotonically_increasing_id().alias("place")))
    cells = written(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]))
    languages = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n_lang").alias("lang_total"))
    sizes = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("n_held"))
    groups = counts.where("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0)
    number = F.row_number().over(W.partitionBy("lang").orderBy("source")).alias("source_id")
    groups = written(groups.select("*", number, share("0", "total", "n_terms").alias("p_zero")))

    held = cells.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "n_terms"))
    one_set = F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("terms")
    sets = written(held.groupBy("lang", "source_id", "p", "p_zero", F.expr("place div 64").alias("block")).agg(one_set))
    joint = sets.groupBy("lang", "block").applyInArrow(joint_cells, "lang string, source_id int, other_id int, joint long")
    joint = joint.groupBy("lang", "source_id", "other_id").agg(F.sum("joint").alias("joint"))

    # What each source's terms would add if the other one held none of them.
    other = groups.select("lang", F.col("source_id").alias("other_id"), F.col("source").alias("item"), F.col("p_zero").alias("q_zero"), F.col("n_held").alias("n_other"))
    levels = sets.groupBy("lang", "source_id", "p").agg(F.sum(F.bit_count("terms")).alias("n_level"))
    alone = levels.join(other, "lang").groupBy("lang", "source_id", "other_id").agg(F.sum(F.col("n_level") * divergence("p", "q_zero")).alias("alone"))
    turned = lambda df: df.select("lang", F.col("other_id").alias("source_id"), F.col("source_id").alias("other_id"), df.columns[-1])
    parts = reduce(DataFrame.unionByName, [x.withColumnRenamed(x.columns[-1], "part_value") for x in (joint, turned(joint), alone, turned(alone))])
    parts = parts.groupBy("lang", "source_id", "other_id").agg(F.sum("part_value").alias("part_value"))
    pairs = groups.join(other, "lang").where("source_id <> other_id").join(parts, ["lang", "source_id", "other_id"], "left")
    neither = (F.col("n_terms") - F.col("n_held") - F.col("n_other")) * divergence("p_zero", "q_zero")
    value = F.when(F.col("n_terms") > 0, neither + F.coalesce("part_value", F.lit(0))).otherwise(0)
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))

    typical = held.withColumn("q", share("n_lang", "lang_total", "n_terms")).where("p > q")
    terms = typical.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence("p", "q").alias("value"))
    place = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", place).union(terms.withColumn("rank", place).where(F.col("rank") <= top_terms))
