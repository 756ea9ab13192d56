"""Count the tokens of texts by merging symbol pairs, without making token ids.

A word starts as single characters. The adjacent pair of the lowest rank merges first, again and again, until
no pair is left that the vocabulary knows; the count is the number of symbols at the start less the merges.
A heap holds the pairs and linked neighbours keep a merge cheap however long the word is.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"


class PairMerging:
    """Token counts by the pieces of a sentencepiece BPE model, with recent words kept in each worker."""

    def __init__(self, path: str, keep: int = 400_000):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        pieces = [i for i in range(model.vocab_size()) if not special(i)]
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in pieces}
        self.pairs = {piece[k : k + 2] for piece in self.rank for k in range(len(piece) - 1)}
        # Words can be counted on their own if no piece goes on behind a space.
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+") if not any(p[1] == SPACE != p[0] for p in self.pairs) else None
        self.keep, self.recent, self.older = keep, {}, {}

    def merged(self, symbols: str) -> int:
        """The number of tokens that the characters of ``symbols`` merge to; unknown ones count as their bytes."""
        rank, parts = self.rank, list(symbols)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(rank[a + b], k, a + b) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in rank]
        heapq.heapify(heap)
        count = len(parts) if all(p in rank for p in parts) else sum(1 if p in rank else len(p.encode()) for p in parts)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = after[left]
            if right >= len(parts) or not parts[left] or parts[left] + parts[right] != pair:
                continue  # one of the two has merged meanwhile
            parts[left], parts[right] = pair, ""
            count -= 1
            after[left] = following = after[right]
            if following < len(parts):
                before[following] = left
                if (new := pair + parts[following]) in rank:
                    heapq.heappush(heap, (rank[new], left, new))
            if (previous := before[left]) >= 0 and (new := parts[previous] + pair) in rank:
                heapq.heappush(heap, (rank[new], previous, new))
        return count

    def _word(self, word: str) -> int:
        """Count a word in parts, cut where no piece of the vocabulary has the two characters together."""
        pairs, total, start = self.pairs, 0, 0
        for k in range(1, len(word)):
            if word[k - 1 : k + 1] not in pairs:
                total, start = total + self._part(word[start:k]), k
        return total + self._part(word[start:])

    def _part(self, part: str) -> int:
        count = self.recent.get(part)
        if count is None:
            count = self.older.get(part) or self.merged(part)
            self.recent[part] = count
        return count

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text, without tokens for its begin and end."""
        cut = [self.words.findall(t) if self.words else [t] for t in self.model.normalize(texts)]
        if len(self.recent) > self.keep:
            self.older, self.recent = self.recent, {}
        new = set().union(*cut).difference(self.recent)
        self.recent.update({word: self.older.get(word) or self._word(word) for word in new})
        return [sum(map(self.recent.__getitem__, words)) for words in cut]


@lru_cache(maxsize=2)
def pair_merging(path: str) -> PairMerging:
    """The counter of this worker process for a model file."""
    return PairMerging(path)


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text; ``model`` is a sentencepiece BPE model file.

    Null and empty texts have no bytes and no tokens. Repeated rows are counted one by one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches):
        counter = pair_merging(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [text or "" for text in part.column("text").to_pylist()]
                columns = [part.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counter.count(texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
