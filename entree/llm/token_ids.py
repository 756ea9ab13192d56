"""Token ids of whole texts by the ``tokenizers`` library, with the ids of recurring words kept in each worker."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np

#: Pieces of a text for byte-level tokenizers: a word with the one space before it, a single line feed, or
#: whatever surrounds longer white space. These tokenizers never join characters across such a border.
SPACED = re.compile(r" ?\S+(?:(?:\s{2,}|[^\S \n])\S*)*|\n(?!\s)|\s+\S*(?:(?:\s{2,}|[^\S \n])\S*)*")
#: Texts without these have single spaces and line feeds only and can be cut by plain replacement.
LONGER_SPACES = ["  ", " \n", "\n ", "\n\n", "\0", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]


def cut_spaced(text: str) -> list[str]:
    """The pieces of ``SPACED``; an empty one may come with them."""
    for space in LONGER_SPACES:
        if space in text:
            return SPACED.findall(text)
    return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")


class TokenIds:
    """Encodes texts with one tokenizer file; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, keep: int = 700_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.keep = Tokenizer.from_file(path), keep
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as file:
            layout = json.load(file)
        splitter, vocab = layout["pre_tokenizer"] or {}, layout["model"]["vocab"]
        self.cut = self.plain = None
        marks = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        if splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"] and not layout["normalizer"]:
            self.cut, self.plain, self.joint = cut_spaced, lambda c: c[0] == " " and c[1:].isalpha(), ""
            marks[[i for token, i in vocab.items() if token[0] == "Ġ"]] = True
        elif layout["model"].get("end_of_word_suffix") and splitter.get("pretokenizers", [{}])[0].get("behavior") == "Removed":
            # White space only separates here, and each word ends with a token that says so.
            self.cut, self.plain, self.joint = lambda text: text.replace("\n", " ").split(" "), str.isalpha, " "
            suffix = layout["model"]["end_of_word_suffix"]
            marks[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
        self.marks = marks

    def _library(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _new_words(self, words: list[str], size: int = 500) -> None:
        """Encode words of letters only, many in one text, and tell them apart by the marked tokens."""
        groups = [words[i : i + size] for i in range(0, len(words), size)]
        for group, ids in zip(groups, self._library([self.joint.join(g) for g in groups])):
            marked = np.flatnonzero(self.marks[np.frombuffer(ids, dtype="<u4")])
            if len(marked) != len(group):  # a letter that the tokenizer itself takes apart
                self.recent.update(zip(group, self._library(group)))
                continue
            borders = [*(marked * 4), len(ids)] if self.joint == "" else [0, *((marked + 1) * 4)]
            self.recent.update((w, ids[a:b]) for w, a, b in zip(group, borders, islice(borders, 1, None)))

    def _learn(self, chunks: set[str]) -> None:
        if len(self.recent) > self.keep:
            self.older, self.recent = self.recent, {}
        new = chunks.difference(self.recent)
        known = {c: self.older[c] for c in new if c in self.older}
        self.recent.update(known)
        new.difference_update(known)
        # "word." is the ids of "word" and those of ".": letters and signs are never joined.
        ended = [c for c in new if c[-1:] in (".", ",") and c[-2:-1].lower()[-1:].isalpha()]
        new.difference_update(ended)
        new |= {part for c in ended for part in (c[:-1], c[-1])}.difference(self.recent)
        words = [c for c in new if c and self.plain(c)]
        self._new_words(words)
        rest = list(new.difference(words))
        self.recent.update(zip(rest, self._library(rest)))
        self.recent.update((c, self.recent[c[:-1]] + self.recent[c[-1]]) for c in ended)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the library gives them without added special tokens."""
        if self.cut is None:
            return self._library(texts)
        cut = [self.cut(text) for text in texts]
        self._learn(set().union(*cut))
        return [b"".join(map(self.recent.__getitem__, chunks)) for chunks in cut]


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """The encoder of this worker process for a tokenizer file; Spark gives it one core, so it starts no threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenIds(path)


def encoded(batches, path: str, end_id: int, size: int = 512):
    """(doc_ids, ids) of slices of Arrow batches with columns ``doc_id`` and ``text``; null is an empty text.

    ``end_id`` is appended to the ids of every text.
    """
    encoder, end = token_ids(path), int(end_id).to_bytes(4, "little")
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            texts = [text or "" for text in part.column("text").to_pylist()]
            yield part.column("doc_id"), [ids + end for ids in encoder.encode(texts)]
