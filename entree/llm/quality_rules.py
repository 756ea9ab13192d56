"""Remove the boilerplate lines of each host, and reject documents that are repetitive, very short or mostly such lines.

Everything is built-in Spark SQL: per-document measures in one narrow scan, and line frequencies by hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entree.llm.line_dedup import line_key
from entree.llm.shared import SPACE_CLASS, given_back, let, set_apart, words_of, written

WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: Column) -> Column:
    """How many words lie in five-word windows that the text has twice or more."""

    def covered(windows: Column) -> Column:
        def repeats(ordered: Column) -> Column:
            hit = F.filter(
                ordered,
                lambda x, j: F.coalesce(x["g"] == F.get(ordered, j - 1)["g"], F.lit(False))
                | F.coalesce(x["g"] == F.get(ordered, j + 1)["g"], F.lit(False)),
            )
            return F.sort_array(F.transform(hit, lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            let(F.sort_array(F.transform(windows, lambda g, i: F.struct(g.alias("g"), i.alias("i")))), repeats),
            start,
            lambda acc, i: F.struct(
                (i + WINDOW).alias("end"), (acc["n"] + i + WINDOW - F.greatest(acc["end"], i)).alias("n")
            ),
            lambda acc: acc["n"],
        )

    def windows_of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    counted = let(
        let(F.transform(words, lambda w: F.xxhash64(w)), windows_of),
        lambda windows: F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(windows)),
    )
    return F.when(F.size(words) < WINDOW + 1, 0).otherwise(counted)


def text_measures(text: Column) -> dict[str, Column]:
    """The measures of one text, by name, given its words in column ``_words``."""
    text = F.coalesce(text, F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size("_words"),
        "word_chars": F.char_length(F.regexp_replace(text, SPACE_CLASS + "+", "")),
        "n_symbols": F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": let(filled, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": repeated_words(F.col("_words")),
    }


def host_lines(texts: DataFrame, max_docs: int, max_share: float) -> DataFrame:
    """The boilerplate lines of each host that has any: ``common_host`` and ``common``, an array of (line_hash, first_doc).

    ``texts`` has ``doc_id``, ``host`` and ``text``. A line is boilerplate when more than ``max_docs`` different
    texts of one host hold it, and more than ``max_share`` of all its different texts; it stays with the smallest
    ``doc_id``. Exact copies of a text count once here, as removing copies is another job. However large a host
    is, it has at most ``1 / max_share`` times as many such lines as its texts have on average.
    """
    texts = texts.select("doc_id", "host", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    totals = texts.select("host", "text_hash").distinct().groupBy(F.col("host").alias("total_host")).agg(F.count("*").alias("n_all"))
    lines = texts.select("doc_id", "host", "text_hash", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("doc_id", "host", "text_hash", line_key(F.col("line")).alias("key")).where("key <> ''")
    texts_with = lines.groupBy("host", F.xxhash64("key").alias("line_hash"), "text_hash").agg(F.min("doc_id").alias("first_doc"))
    return (
        texts_with.groupBy("host", "line_hash")
        .agg(F.count("*").alias("n_texts"), F.min("first_doc").alias("first_doc"))
        .where((F.col("n_texts") > max_docs) & F.col("first_doc").isNotNull())
        .join(totals, F.col("host").eqNullSafe(F.col("total_host")))
        .where(F.col("n_texts") > max_share * F.col("n_all"))
        .groupBy(F.col("host").alias("common_host"))
        .agg(F.collect_list(F.struct("line_hash", "first_doc")).alias("common"))
    )


def without_lines(text: Column, hashes: Column) -> Column:
    """``text`` without the lines whose keys have one of the ``hashes``; null if it has none of them."""

    def stay(lines: Column) -> Column:
        return F.filter(lines, lambda line: ~F.array_contains(hashes, F.xxhash64(line_key(line))))

    shorter = let(
        F.split(text, "\n"),
        lambda lines: let(stay(lines), lambda left: F.when(F.size(left) < F.size(lines), F.array_join(left, "\n"))),
    )
    return F.when(F.size(hashes) > 0, shorter)


def _judged(
    docs: DataFrame,
    host: str = "source",
    max_docs: int = 10,
    max_share: float = 0.1,
    max_boilerplate: float = 0.9,
    min_words: int = 10,
    max_repeated_pct: int = 20,
) -> tuple[DataFrame, dict[str, Column]]:
    rows, given = set_apart(docs)
    doc_id, text = given["doc_id"], given["text"]
    # Written first, so that Spark knows its size when it plans the join: a small table never moves the texts.
    common = written(host_lines(rows.select(doc_id.alias("doc_id"), given[host].alias("host"), text.alias("text")), max_docs, max_share))
    rows = rows.join(common, given[host].eqNullSafe(F.col("common_host")), "left")
    others = F.transform(F.filter("common", lambda c: ~c["first_doc"].eqNullSafe(doc_id)), lambda c: c["line_hash"])
    rows = rows.withColumn("_taken", others).withColumns({"_words": words_of(text), "_left": without_lines(text, F.col("_taken"))})
    measures = {name: m.cast("long").alias(name) for name, m in text_measures(text).items()}
    n_left = F.when(F.col("_left").isNotNull(), F.size(words_of(F.col("_left"))))
    rows = rows.select(*given.values(), "_left", *measures.values(), n_left.alias("_n_left"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_pct * F.col("n_words"))
    rows = rows.withColumns({"boilerplate": F.coalesce(1 - F.col("_n_left") / F.col("n_words"), F.lit(0.0)), "base_failed": failed})
    depleted = (F.col("boilerplate") > max_boilerplate) | F.coalesce(F.col("_n_left") < min_words, F.lit(False))
    return rows.withColumn("kept", ~F.col("base_failed") & ~depleted), given | {"text": F.coalesce("_left", text)}


def judge_quality(docs: DataFrame, **rules) -> DataFrame:
    """The rows of ``docs`` without the boilerplate lines of their host, with measures and a verdict.

    A document fails the base rules with fewer than ``min_words`` (10) words, or when more than
    ``max_repeated_pct`` (20) percent of its words are in repeated five-word windows. Column ``host`` ("source")
    tells which documents belong together; ``max_docs`` (10) and ``max_share`` (0.1) which of their lines are
    boilerplate (see ``host_lines``). A document is also rejected when these lines hold more than
    ``max_boilerplate`` (0.9) of its words, or leave fewer than ``min_words``.

    Null, empty and blank texts have no words and are rejected. A null host is a host like any other. Rows
    that repeat others are judged like them. All columns of ``docs`` pass through, ``text`` without the lines.
    Adds the measures, which are those of the whole text, ``boilerplate`` (a share), ``base_failed`` and ``kept``;
    they replace columns of ``docs`` with the same names.
    """
    rows, given = _judged(docs, **rules)
    return given_back(rows, given, [*MEASURES, "boilerplate", "base_failed", "kept"])


def keep_good_documents(docs: DataFrame, **rules) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all columns of ``docs`` and ``text`` without boilerplate lines."""
    rows, given = _judged(docs, **rules)
    return given_back(rows.where("kept"), given)
