"""Compress vectors to a few bytes with one codebook for each of their parts, in exact integer arithmetic.

Codebooks are fitted by Lloyd rounds over all vectors. Every part of a vector keeps its entry and the exact
distance to it from round to round. Where that entry didn't move, all entries that didn't move either are as far
as before, so the part is compared with the moved ones only; where it moved, with all.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entree.llm.shared import written

#: Components become whole numbers of this fraction.
SCALE = 1024


@dataclass
class Codebook:
    """The entries of one part (rows), and which of them the last round moved."""

    entries: np.ndarray
    moved: np.ndarray

    def distances(self, parts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Exact squared distances of each part to the ``chosen`` entries."""
        entries = self.entries[chosen]
        norms = [(x * x).sum(1) for x in (parts, entries)]
        # Floating point products are faster, and exact while every sum fits into 53 bits.
        exact = max(n.max(initial=0) for n in norms) < 1 << 52
        kind = np.float64 if exact else np.int64
        products = (parts.astype(kind) @ entries.astype(kind).T).astype(np.int64)
        return norms[0][:, None] - 2 * products + norms[1]

    def nearest(self, parts: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its distance; of equally near ones the first.

        ``codes`` and ``errors`` are those before the last move; code -1 is none yet.
        """
        codes, errors = codes.copy(), errors.copy()
        stale = (codes < 0) | self.moved[codes]
        for rows, chosen in ((stale, np.arange(len(self.entries))), (~stale, np.flatnonzero(self.moved))):
            if rows.any() and len(chosen):
                found = self.distances(parts[rows], chosen)
                best = found.argmin(1)
                near, code = found[np.arange(len(best)), best], chosen[best]
                closer = stale[rows] | (near < errors[rows]) | ((near == errors[rows]) & (code < codes[rows]))
                codes[rows] = np.where(closer, code, codes[rows])
                errors[rows] = np.where(closer, near, errors[rows])
        return codes, errors


def whole_vectors(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, length)


def assigned(vectors: DataFrame, books: list[Codebook], bounds: list[int]) -> DataFrame:
    """``vectors`` with the nearest entries of ``books`` in ``codes`` and the distances in ``errors``, as a new table."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def assign(batches):
        for batch in batches:
            whole, n = whole_vectors(batch.column("whole"), bounds[-1]), len(shared.value)
            codes, errors = (whole_vectors(batch.column(c), n) for c in ("codes", "errors"))
            for k, book in enumerate(shared.value):
                codes[:, k], errors[:, k] = book.nearest(whole[:, bounds[k] : bounds[k + 1]], codes[:, k], errors[:, k])
            lists = [pa.array(list(x), kind) for x, kind in ((codes, pa.list_(pa.int32())), (errors, pa.list_(pa.int64())))]
            for name, values in zip(("codes", "errors"), lists):
                batch = batch.set_column(batch.schema.get_field_index(name), name, values)
            yield batch

    return written(vectors.mapInArrow(assign, vectors.schema))


def moved_books(vectors: DataFrame, books: list[Codebook], bounds: list[int]) -> list[Codebook]:
    """``books`` with every used entry at the mean of its parts, rounded down. Only sums per entry reach the driver."""
    n_entries, width = len(books[0].entries), max(np.diff(bounds))

    def add(batches):
        sums = np.zeros((len(books), n_entries, width + 1), dtype=np.int64)
        for batch in batches:
            whole, codes = whole_vectors(batch.column("whole"), bounds[-1]), whole_vectors(batch.column("codes"), len(books))
            for k in range(len(books)):
                part = whole[:, bounds[k] : bounds[k + 1]]
                np.add.at(sums[k, :, -1], codes[:, k], 1)
                np.add.at(sums[k, :, : part.shape[1]], codes[:, k], part)
        part, entry = np.nonzero(sums[:, :, -1])
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    added = vectors.select("whole", "codes").mapInArrow(add, "part long, entry long, sums array<long>")
    totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(width + 1)]
    moved = [Codebook(b.entries.copy(), np.zeros(n_entries, dtype=bool)) for b in books]
    for part, entry, *sums, count in added.groupBy("part", "entry").agg(*totals).collect():
        mean = [int(s) // int(count) for s in sums[: bounds[part + 1] - bounds[part]]]
        moved[part].moved[entry] = (moved[part].entries[entry] != mean).any()
        moved[part].entries[entry] = mean
    return moved


def compress_vectors(vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """A code for every vector, and the codebooks (one array of entries per part) that decode it.

    Takes ``vec_id``, ``embedding`` and any other columns. Returns these without ``embedding``, and with ``codes``
    (an entry per part) and ``errors`` (the squared distance to each, in units of 1 / ``SCALE``). Vectors are cut
    into ``n_parts`` consecutive parts, equal ones where their length allows. Codebooks start from the vectors of
    the ``n_entries`` smallest ids, or from all if there are fewer.

    Left out are vectors that are null or empty, hold null or non-finite components, or differ in length from the
    one with the smallest id; also those with components so large (about 180,000 at 64 dimensions) that distances
    would not fit into 64 bits. Repeated rows count each time. No vectors give no rows and empty codebooks.
    """
    value = F.col("embedding")
    most = F.sqrt(F.lit(2.0**61) / F.size(value)) / SCALE
    usable = (F.size(value) > 0) & F.forall(value, lambda x: F.coalesce((F.abs(x) < most) & ~F.isnan(x), F.lit(False)))
    whole = F.transform(value, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    others = [c for c in vectors.columns if c != "embedding"]
    none = [F.array_repeat(F.lit(x), n_parts).alias(c) for x, c in ((-1, "codes"), (F.lit(0).cast("long"), "errors"))]
    state = vectors.where(usable).select(F.struct(*others).alias("row"), whole.alias("whole"), *none)
    first = state.orderBy("row.vec_id", "whole").select(F.size("whole")).first()
    length = first[0] if first else n_parts
    state = written(state.where(F.size("whole") == length))
    start = state.orderBy("row.vec_id", "whole").limit(n_entries).select("whole").toArrow().column(0).to_pylist()
    start = np.array(start, dtype=np.int64).reshape(-1, length)
    bounds = [length * k // n_parts for k in range(n_parts + 1)]
    books = [Codebook(start[:, a:b], np.ones(len(start), dtype=bool)) for a, b in zip(bounds, bounds[1:])]
    if first:
        for _ in range(rounds):
            state = assigned(state, books, bounds)
            books = moved_books(state, books, bounds)
        state = assigned(state, books, bounds)
    return state.select("row.*", "codes", "errors"), [book.entries for book in books]


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
