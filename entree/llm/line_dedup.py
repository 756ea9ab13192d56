"""Remove lines that many documents share, with levelled runs of line hashes.

Every batch of documents leaves one run: its distinct lines as two 64-bit hashes, sorted, each with the
number of documents that hold it and the largest of their ids. When a level has ``fanout`` runs, they are
merged into one run of the next level, so a store of many batches stays a handful of sorted tables. A new
batch is compared with the runs by a merge join on the hashes, never with earlier texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entree.llm.shared import SPACES, given_back, lower_ascii, set_apart, shared_folder, written

HASHES = ["h1", "h2"]


def line_key(line):
    """What makes two lines equal: the line without outer ASCII white space, A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def line_hashes(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """(doc_id, h1, h2) of the distinct lines of each document whose key has ``min_chars`` code points or more.

    Rows without a ``doc_id`` or text give no lines.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    keys = lines.select("doc_id", F.btrim("line", F.lit(SPACES)).alias("key")).where(F.char_length("key") >= min_chars)
    keys = keys.select("doc_id", lower_ascii(F.col("key")).alias("key"))
    return keys.select("doc_id", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")).distinct()


class LineRuns:
    """Levelled sorted runs of line hashes in one shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = 2):
        self.spark, self.folder, self.fanout = spark, folder or shared_folder(spark), fanout
        self.levels: list[list[DataFrame]] = [[]]
        self._written = 0

    def _write(self, run: DataFrame) -> DataFrame:
        self._written += 1
        return written(run.sortWithinPartitions(*HASHES), f"{self.folder}/run-{self._written}")

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        lines = reduce(DataFrame.unionByName, runs)
        return lines.groupBy(*HASHES).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch's ``line_hashes`` as a run and return those that no earlier run holds (lazily).

        Each document must come in one batch only, as its lines are counted once per batch.
        """
        new = lines
        for run in self.runs():
            new = new.join(run, HASHES, "left_anti")
        own = lines.groupBy(*HASHES).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        self.levels[0].append(self._write(own))
        self._compact()
        return new

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fanout:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self._merged(runs)))
                self.levels[level] = []

    def runs(self) -> list[DataFrame]:
        """All current runs, the newest level first."""
        return [run for runs in self.levels for run in runs]

    def shared_lines(self, min_docs: int) -> DataFrame:
        """The lines that at least ``min_docs`` documents hold, with the document that keeps each."""
        runs = self.runs()
        return (runs[0] if len(runs) == 1 else self._merged(runs)).where(F.col("n_docs") >= min_docs)


def _lines_removed(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4) -> tuple[DataFrame, dict[str, Column]]:
    spark = docs.sparkSession
    folder = shared_folder(spark)
    lines = line_hashes(docs, min_chars).withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int"))
    lines = written(lines, f"{folder}/lines", partition_by="batch")
    runs = LineRuns(spark, folder)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).drop("batch"))
    shared = runs.shared_lines(min_docs)
    surplus = (
        lines.join(shared, HASHES)
        .where(F.col("doc_id") < F.col("last_doc"))
        .groupBy(F.col("doc_id").alias("_surplus_of"))
        .agg(F.collect_set("h1").alias("_surplus"))
    )
    rows, given = set_apart(docs)
    text = F.coalesce(given["text"], F.lit(""))
    all_lines = F.split(text, "\n")
    stay = F.filter(
        all_lines,
        lambda line: (F.char_length(F.btrim(line, F.lit(SPACES))) < min_chars)
        | ~F.array_contains("_surplus", F.xxhash64(line_key(line))),
    )
    rows = rows.join(surplus, given["doc_id"] == F.col("_surplus_of"), "left")
    kept = F.when(F.col("_surplus").isNotNull(), stay)
    rows = rows.withColumns({"_kept": kept, "n_lines": F.size(all_lines).cast("long")})
    dropped = F.when(F.col("_kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("_kept")).cast("long")
    left = F.when(F.col("_kept").isNull(), text).otherwise(F.array_join("_kept", "\n"))
    return rows.withColumns({"n_dropped": dropped, "_left": left}), given | {"text": F.col("_left")}


def remove_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4) -> DataFrame:
    """Take lines that many documents share out of all of them but the one with the largest ``doc_id``.

    A line counts as shared when ``min_docs`` documents or more hold its key (see ``line_key``) and the key
    has ``min_chars`` code points or more. Needs ``doc_id`` and ``text``; every other column passes through.
    Adds ``n_lines`` (before the removal) and ``n_dropped``, which replace columns of these names, and ``text`` is
    what stays, joined by line feeds.

    Null and empty texts are one empty line and become empty text. Rows without ``doc_id`` keep their lines.
    Rows that repeat a ``doc_id`` are one document to the counts, and each of them stays as a row. The table
    is taken in ``batches`` parts by hash of ``doc_id``, as if they were delivered one after the other.
    """
    rows, given = _lines_removed(docs, min_docs, min_chars, batches)
    return given_back(rows, given, ["n_lines", "n_dropped"])


def keep_own_lines(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with all its columns and the texts that ``remove_shared_lines`` leaves."""
    return given_back(*_lines_removed(docs, **limits))
