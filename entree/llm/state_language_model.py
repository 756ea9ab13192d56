"""Score texts with a hidden Markov language model that is trained on the same table.

Each latent state prefers some classes of words (short words, or the first and last letters of long ones), and
follows the others by chance. A word's share of its class is counted over all training texts. Baum-Welch rounds
add up the expected counts of all partitions, which have a fixed size; word counts grow with the corpus and stay
distributed. The scaled forward recursion then gives the exact probability of each text.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from entree.llm.shared import written

CLASSES = 1 << 14
#: The token that ends each text; no word has white space.
END = b"\n"
#: Texts are joined into blocks of at least this many tokens, unless a partition ends.
BLOCK_TOKENS = 1 << 20
#: Tokens are worked on in rows of this length, all rows at once.
ROW_TOKENS = 128
KINDS = {
    "doc_ids": pa.list_(pa.int64()), "learn": pa.list_(pa.bool_()), "lengths": pa.list_(pa.int64()), "tokens": pa.binary(),
    "words": pa.list_(pa.int64()), "classes": pa.list_(pa.int32()), "counts": pa.list_(pa.int64()),
}


def word_class(word: bytes) -> int:
    return zlib.crc32(word if len(word) < 7 else word[:1] + b" " + word[-3:]) % CLASSES


def words_in(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts in one array, with A-Z in lower case, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.not_equal(words, "")
    # Only words are lower-cased: given a slice of an array, ascii_lower returns other texts.
    return pc.ascii_lower(words.filter(filled)), np.bincount(text.filter(filled).to_numpy(), minlength=len(texts))


def packed_ids(ids: np.ndarray) -> bytes:
    """Ids in compressed form, the bytes of one weight together, as the higher ones are mostly zero."""
    return pa.compress(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpacked_ids(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), dtype=np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def text_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of texts from (doc_id, learn, text): tokens as places in the block's own list of words, and its training counts."""

    def block(parts: list) -> pa.RecordBatch:
        doc_ids, learn, words, sizes = ([part[i] for part in parts] for i in range(4))
        lengths, found = np.concatenate(sizes) + 1, pa.concat_arrays(words).dictionary_encode()
        tokens, inner = np.zeros(lengths.sum(), dtype=np.int64), np.ones(lengths.sum(), dtype=bool)
        inner[np.cumsum(lengths) - 1] = False
        tokens[inner] = found.indices.to_numpy() + 1
        learn, texts = pa.concat_arrays(learn), [END, *found.dictionary.cast(pa.large_binary()).to_pylist()]
        trained = tokens[np.repeat(learn.to_numpy(zero_copy_only=False), lengths)]
        columns = {
            "doc_ids": [pa.concat_arrays(doc_ids).to_pylist()],
            "learn": [learn.to_pylist()],
            "lengths": [lengths],
            "tokens": [packed_ids(tokens)],
            "words": [np.fromiter(map(xxhash.xxh3_64_intdigest, texts), dtype=np.uint64, count=len(texts)).view(np.int64)],
            "classes": [np.fromiter(map(word_class, texts), dtype=np.int32, count=len(texts))],
            "counts": [np.bincount(trained, minlength=len(texts))],
        }
        return pa.RecordBatch.from_pydict({name: pa.array(value, KINDS[name]) for name, value in columns.items()})

    def blocks(batches):
        parts, n = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                parts.append((part.column("doc_id"), part.column("learn"), *words_in(part.column("text"))))
                n += len(parts[-1][2]) + part.num_rows
                if n >= BLOCK_TOKENS:
                    yield block(parts)
                    parts, n = [], 0
        if n:
            yield block(parts)

    return written(docs.mapInArrow(blocks, from_arrow_schema(pa.schema(KINDS))).select(F.monotonically_increasing_id().alias("block"), "*"))


@dataclass
class StateModel:
    """``start`` of the first token's state, ``moves[i, j]`` from state i to j, ``emits[c, i]`` of class c in state i."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def rows(self, classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Tokens laid out by (place in row, row): the chance of each in every state, and the rows where a text begins."""
        rest = -len(classes) % ROW_TOKENS
        seen = np.concatenate([self.emits[classes], np.ones((rest, len(self.start)), dtype=self.emits.dtype)])
        begins = np.concatenate([first, np.ones(rest, dtype=bool)]).reshape(-1, ROW_TOKENS).T
        seen = seen.reshape(-1, ROW_TOKENS, len(self.start)).transpose(1, 0, 2)
        return np.ascontiguousarray(seen), [np.flatnonzero(row) for row in begins]

    def forward(self, seen: np.ndarray, begins: list[np.ndarray], state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after each token, and the chance of each token, given those before it."""
        states, chances = np.empty_like(seen), np.empty(seen.shape[:2], dtype=seen.dtype)
        for t, now in enumerate(seen):
            state = state @ self.moves
            state[begins[t]] = self.start
            state *= now
            chances[t] = state.sum(1)
            state /= chances[t][:, None]
            states[t] = state
        return states, chances

    def row_starts(self, seen: np.ndarray, begins: list[np.ndarray]) -> np.ndarray:
        """The state before each row when it continues the row before.

        All rows are first passed from every possible state at once, so that one long text takes no longer than many short ones.
        """
        n_rows, n = seen.shape[1:]
        through = np.tile(np.eye(n, dtype=seen.dtype), (n_rows, 1, 1))
        for t, now in enumerate(seen):
            after = (through.reshape(-1, n) @ self.moves).reshape(through.shape)
            after[begins[t]] = through[begins[t]].sum(2, keepdims=True) * self.start
            after *= now[:, None]
            through = after / after.sum((1, 2), keepdims=True)
        state, starts = self.start, np.empty((n_rows, n), dtype=seen.dtype)
        for row in range(n_rows):
            starts[row] = state
            state = state @ through[row]
            state = state / state.sum()
        return starts

    def log_chances(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 of the chance of each token's class, given all tokens of its text before it."""
        seen, begins = self.rows(classes, first)
        chances = self.forward(seen, begins, self.row_starts(seen, begins))[1]
        return np.log10(chances.T.ravel()[: len(classes)])

    def expected_counts(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Counts by state (columns) of classes, then of moves from each state, then of first tokens. Each row is a text of its own."""
        seen, begins = self.rows(classes, first)
        begins[0] = np.arange(seen.shape[1])
        states, _ = self.forward(seen, begins, np.empty_like(seen[0]))
        moved, later = np.zeros(self.moves.shape), np.ones_like(seen[0])
        for t in range(len(seen) - 1, -1, -1):
            ahead, before = seen[t] * later, states[t - 1]
            states[t] *= later
            states[t] /= states[t].sum(1, keepdims=True)
            later = ahead @ self.moves.T
            likely = (before * later).sum(1, keepdims=True)
            likely[begins[t]] = np.inf
            moved += (before / likely).T @ ahead
            later /= later.sum(1, keepdims=True)
            later[begins[t]] = 1
        weights = states.transpose(1, 0, 2).reshape(-1, len(self.start))[: len(classes)]
        started = weights[first | (np.arange(len(classes)) % ROW_TOKENS == 0)].sum(0)
        by_class = [np.bincount(classes, weights[:, k], minlength=CLASSES) for k in range(len(self.start))]
        return np.vstack([np.stack(by_class, 1), moved * self.moves, started[None]])


def first_tokens(lengths: np.ndarray) -> np.ndarray:
    first = np.zeros(lengths.sum(), dtype=bool)
    first[np.cumsum(lengths) - lengths] = True
    return first


def fit_states(blocks: DataFrame, totals: np.ndarray, n_states: int, rounds: int, seed: int = 0) -> StateModel:
    """Train by Baum-Welch rounds on all texts that ``learn``; ``totals`` are their tokens by class.

    Only sums by class and state reach the driver. Emissions are smoothed towards the share of each class in all texts.
    """
    random, share = np.random.default_rng(seed), (totals + 1) / (totals.sum() + CLASSES)
    emits = share[:, None] * (1 + 10 * np.eye(n_states)[random.integers(0, n_states, CLASSES)])
    moves = np.full((n_states, n_states), 0.03 / max(1, n_states - 1)) + np.eye(n_states) * (0.97 - 0.03 / max(1, n_states - 1))
    model = StateModel(np.full(n_states, 1 / n_states), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))
    for _ in range(rounds):
        quick = StateModel(*[x.astype(np.float32) for x in (model.start, model.moves, model.emits)])
        shared = blocks.sparkSession.sparkContext.broadcast(quick)

        def expect(batches):
            total = np.zeros((CLASSES + n_states + 1, n_states))
            for batch in batches:
                for learn, lengths, tokens, classes in zip(*[batch.column(c) for c in ("learn", "lengths", "tokens", "classes")]):
                    learn, lengths = learn.values.to_numpy(zero_copy_only=False), lengths.values.to_numpy()
                    if learn.any():
                        own = classes.values.to_numpy()[unpacked_ids(tokens.as_py(), lengths.sum())]
                        total += shared.value.expected_counts(own[np.repeat(learn, lengths)], first_tokens(lengths[learn]))
            hit = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(hit), *total[hit].astype(np.float32).T], ["row", *names])

        names = [f"n{k}" for k in range(n_states)]
        counted = blocks.select("learn", "lengths", "tokens", "classes").mapInArrow(expect, "row long, " + ", ".join(f"{n} float" for n in names))
        sums = counted.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
        counts = np.zeros((CLASSES + n_states + 1, n_states))
        counts[sums.column("row").to_numpy()] = np.stack([sums.column(n).to_numpy() for n in names], 1)
        by_class, moved, started = np.split(counts, [CLASSES, CLASSES + n_states])
        emits = (by_class + CLASSES * share[:, None]) / (by_class.sum(0) + CLASSES)
        model = StateModel((started[0] + 1) / (started + 1).sum(), (moved + 1) / (moved + 1).sum(1, keepdims=True), emits)
    return model


def score_texts(docs: DataFrame, learn: Column, n_states: int = 6, rounds: int = 4) -> DataFrame:
    """The log10 probability of every text of ``docs`` (``doc_id``, ``text``), learnt from the rows where ``learn`` holds.

    Returns ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens that occur in training texts), ``train_tokens``
    (all of these), ``base_score`` (each token alone, by its smoothed count) and ``score`` (the model's). Tokens are
    the words between ASCII white space, with A-Z in lower case, and the end of the text.

    Null, empty and blank texts are one token, their end. Rows where ``learn`` is null don't teach; repeated rows
    count each time. Without training texts all words are equally unknown.
    """
    rows = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), F.col("text"))
    blocks = text_blocks(rows)
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "classes", "counts")).alias("at", "word"))
    words = words.select("block", "at", F.col("word.words").alias("word"), F.col("word.classes").alias("class"), F.col("word.counts").alias("count"))
    # A word has one row per block at most, so that no word's rows are many.
    same = W.partitionBy("word")
    counted = words.select("block", "at", "class", "count", F.sum("count").over(same).alias("n"), (F.row_number().over(same.orderBy("block")) == 1).alias("once"))
    counted = written(counted)
    by_class = counted.groupBy("class").agg(F.sum("count").alias("n"), F.sum(F.expr("int(once and n > 0)")).alias("n_words")).toArrow()
    totals = np.zeros((2, CLASSES), dtype=np.int64)
    totals[:, by_class.column("class").to_numpy()] = [by_class.column(c).to_numpy() for c in ("n", "n_words")]
    n_train, n_words = (int(x) for x in totals.sum(1))
    shared = docs.sparkSession.sparkContext.broadcast((fit_states(blocks, totals[0], n_states, rounds), totals))

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        model, (in_class, words_in_class) = shared.value
        lengths = block.column("lengths").combine_chunks().values.to_numpy()
        tokens = unpacked_ids(block.column("tokens")[0].as_py(), lengths.sum())
        classes, counts = (np.zeros(len(found), dtype=np.int64) for _ in range(2))
        classes[found.column("at").to_numpy()], counts[found.column("at").to_numpy()] = (found.column(c).to_numpy() for c in ("class", "n"))
        within = np.log10((counts + 1) / (in_class + words_in_class + 1)[classes])
        chances = model.log_chances(classes[tokens], first_tokens(lengths)) + within[tokens]
        alone = np.log10((counts + 1) / (n_train + n_words + 1))[tokens]
        by_text = lambda values: np.add.reduceat(values, np.cumsum(lengths) - lengths)
        columns = [
            block.column("doc_ids").combine_chunks().values, block.column("learn").combine_chunks().values, lengths,
            by_text((counts > 0).astype(np.int64)[tokens]), by_text(alone), by_text(chances),
        ]
        return pa.table(dict(zip(["doc_id", "learn", "n_tokens", "n_known", "base_score", "score"], columns)))

    texts = blocks.select("block", "doc_ids", "learn", "lengths", "tokens").groupBy("block")
    scored = texts.cogroup(counted.select("block", "at", "class", "n").groupBy("block")).applyInArrow(
        score, "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "learn", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score")
