"""Tag toxic spans with a linear-chain conditional random field and score documents by them.

Only documents carry labels. Their tokens are labelled first: a word, or the beginning of a word, that occurs
in toxic documents far more often than chance allows marks its tokens as toxic. The field learns from these
labelled tokens, and forward-backward marginals then tag every token of every text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Texts are tagged in chains of this many words.
CHAIN = 64


@lru_cache(maxsize=200_000)
def features(word: str) -> tuple[str, ...]:
    """The word in lower case and its beginnings of three to six letters."""
    word = word.lower()
    return (word, *(f"{word[:n]}-" for n in range(3, 7) if len(word) > n))


@dataclass
class TokenField:
    """A two-state chain: ``weights`` favour the toxic state, ``moves[i, j]`` scores state j after i."""

    weights: dict[str, float]
    bias: float
    moves: np.ndarray

    def emission(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(word))


def marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For chains (rows) of scores: P(toxic) of each token, and the expected number of each move."""
    n, length = scores.shape
    step, seen = np.exp(moves), np.exp(np.clip(scores, -30, 30))
    forward, backward = np.empty((length, n, 2)), np.ones((length, n, 2))
    forward[0] = np.stack([np.ones(n), seen[:, 0]], 1)
    forward[0] /= forward[0].sum(1, keepdims=True)
    for t in range(1, length):
        now = forward[t - 1] @ step
        now[:, 1] *= seen[:, t]
        forward[t] = now / now.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        later = backward[t + 1].copy()
        later[:, 1] *= seen[:, t + 1]
        now = later @ step.T
        backward[t] = now / now.sum(1, keepdims=True)
    both = forward * backward
    toxic = (both[..., 1] / both.sum(2)).T
    ahead = backward[1:].copy()
    ahead[..., 1] *= seen[:, 1:].T
    moved = forward[:-1, :, :, None] * step * ahead[:, :, None, :]
    return toxic, (moved / moved.sum((2, 3), keepdims=True)).sum((0, 1))


def without_copies(texts: list[str], toxic: list[int], most: float = 0.3) -> list[tuple[str, int]]:
    """The labelled texts of which at most a share of the sentences stands in an earlier one.

    Words of a text that was copied often would otherwise look as if many documents had chosen them.
    """
    seen, kept = set(), []
    for text, label in zip(texts, toxic):
        sentences = {s.strip() for s in re.split(r"[.\n]+", text.lower()) if s.strip()}
        if len(sentences & seen) <= most * len(sentences):
            kept.append((text, label))
        seen |= sentences
    return kept


def label_features(texts: list[str], toxic: list[int]) -> set[str]:
    """Features that occur in toxic documents more often than chance explains, given how many are as frequent."""
    counts, hits = Counter(), Counter()
    for text, label in zip(texts, toxic):
        own = {f for word in set(WORD.findall(text)) for f in features(word)}
        counts.update(own)
        if label:
            hits.update(own)
    base = min(max(sum(map(bool, toxic)) / max(1, len(toxic)), 1e-6), 1 - 1e-6)
    ordered = np.sort(np.fromiter(counts.values(), dtype=int))
    found = set()
    for f, hit in hits.items():
        share = (hit + 0.01) / (counts[f] + 0.02)
        if share > 0.95:
            surprise = counts[f] * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
            as_frequent = len(ordered) - np.searchsorted(ordered, counts[f])
            if surprise > np.log(as_frequent) + 2:
                found.add(f)
    return found


def fit_field(texts: list[str], toxic: list[int], clean_chains: int = 3000, steps: int = 80, penalty: float = 1e-3) -> TokenField:
    """Fit the field to labelled documents by gradient ascent on the likelihood of their token labels.

    It learns from all chains with a toxic token and from ``clean_chains`` others, spread over the texts.
    Without toxic documents every token gets a score near zero.
    """
    examples = without_copies(texts, toxic)
    marks = label_features([text for text, _ in examples], [label for _, label in examples])
    hot, cold = [], []
    for text, label in examples:
        words = WORD.findall(text)
        for at in range(0, len(words), 16):
            chain = words[at : at + 16]
            labels = [int(bool(label) and not marks.isdisjoint(features(w))) for w in chain]
            (hot if any(labels) else cold).append((chain, labels))
    chains = hot[:: 1 + len(hot) // clean_chains] + cold[:: 1 + len(cold) // clean_chains]
    if not hot:
        return TokenField({}, -12.0, np.zeros((2, 2)))
    # Chains of one length are computed together; the last one of a text may be short.
    chains.sort(key=lambda chain: len(chain[0]))
    groups, at = [], 0
    for length, n in sorted(Counter(len(chain) for chain, _ in chains).items()):
        groups.append((slice(at, at + n * length), (n, length)))
        at += n * length
    index: dict[str, int] = {}
    of_token, feature = [], []
    for k, word in enumerate(w for chain, _ in chains for w in chain):
        for f in features(word):
            of_token.append(k)
            feature.append(index.setdefault(f, len(index)))
    of_token, feature = np.array(of_token), np.array(feature)
    gold, gold_moves = np.array([x for _, labels in chains for x in labels], dtype=float), np.zeros((2, 2))
    for own, shape in groups:
        rows = gold[own].reshape(shape)
        gold_moves += [[((rows[:, :-1] == i) & (rows[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)]
    weights, bias, moves = np.zeros(len(index)), -3.0, np.zeros((2, 2))
    squares = [np.full(len(index), 1e-2), 1e-2, np.full((2, 2), 1e-2)]
    for _ in range(steps):
        scores = bias + np.bincount(of_token, weights[feature], gold.size)
        error, moved = gold.copy(), np.zeros((2, 2))
        for own, shape in groups:
            toxic_now, moved_now = marginals(scores[own].reshape(shape), moves)
            error[own] -= toxic_now.ravel()
            moved += moved_now
        slopes = [np.bincount(feature, error[of_token], len(index)) - penalty * weights, error.sum(), gold_moves - moved]
        squares = [s + g * g for s, g in zip(squares, slopes)]
        weights, bias, moves = (x + 0.5 * g / np.sqrt(s) for x, g, s in zip((weights, bias, moves), slopes, squares))
    return TokenField({f: float(weights[k]) for f, k in index.items() if abs(weights[k]) > 1e-3}, float(bias), moves)


def training_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int) -> tuple[list[str], list[int]]:
    """At most ``max_rows`` labelled texts, chosen by hash of ``doc_id``, none above ``max_chars`` characters."""
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("_label"))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.where(F.char_length("text") <= max_chars).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.dropDuplicates(["doc_id"]).select("doc_id", "text", "_label").orderBy("doc_id").collect()
    return [row["text"] for row in rows], [int(row["_label"]) for row in rows]


def score_toxicity(docs: DataFrame, field: TokenField, threshold: float = 0.7) -> DataFrame:
    """Tag every whole text: ``doc_id``, ``score`` and ``spans``.

    ``score`` is the highest probability of any token to be toxic; null, empty and wordless texts score 0.
    ``spans`` are the (start, end) character offsets of runs of tokens at or above ``threshold``.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def tag(batches):
        field, known = shared.value, {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [text or "" for text in part.column("text").to_pylist()]
                words = [WORD.findall(text) for text in texts]
                if len(known) > 400_000:
                    known = {}
                known.update((w, field.emission(w)) for w in set().union(*words).difference(known))
                lengths = np.array([-(-len(w) // CHAIN) for w in words])
                scores = np.full((max(1, lengths.sum()), CHAIN), -30.0)
                flat, starts = scores.ravel(), (np.cumsum(lengths) - lengths) * CHAIN
                for start, own in zip(starts, words):
                    flat[start : start + len(own)] = [known[w] for w in own]
                toxic = marginals(scores, field.moves)[0].ravel()
                best, spans = [], []
                for text, start, own in zip(texts, starts, words):
                    mine = toxic[start : start + len(own)]
                    best.append(float(mine.max()) if own else 0.0)
                    spans.append(toxic_spans(text, mine >= threshold) if best[-1] >= threshold else [])
                columns = [part.column("doc_id"), pa.array(best), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(tag, f"doc_id {id_type}, score double, spans array<struct<start:long,end:long>>")


def toxic_spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of the runs of toxic words."""
    spans, running = [], False
    for match, hit in zip(WORD.finditer(text), toxic):
        if hit and running:
            spans[-1]["end"] = match.end()
        elif hit:
            spans.append({"start": match.start(), "end": match.end()})
        running = bool(hit)
    return spans


def toxicity_of_documents(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 6000, max_chars: int = 20_000, threshold: float = 0.7
) -> DataFrame:
    """Fit the field to a bounded sample of labelled texts and tag all of ``docs``; see ``score_toxicity``.

    Training takes ``max_rows`` labelled texts at most, and only those of up to ``max_chars`` characters.
    """
    return score_toxicity(docs, fit_field(*training_texts(docs, labels, label, max_rows, max_chars)), threshold)
