"""Token ids, counts, files, packing and toxicity. All texts here are made up for the tests."""

import io
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from entree.llm.packing import pack_documents, plan_packs, token_pieces
from entree.llm.token_counts import count_tokens
from entree.llm.token_files import TokenFileReader, TokenFileWriter, read_token_files, write_token_files
from entree.llm.token_ids import TokenIds
from entree.llm.toxicity import fit_field, marginals, toxicity_of_documents

ODD = [
    None, "", " ", " a", "a  b", "a \n b", "\n", "x\n", "\n\nx", "x.\ny.", "it's. don't, İstanbul, İ.", "a\x1cb c\x85d", "a\0b",
    "<|endoftext|> a <|endoftext|>. b<|endoftext|>,", "ΑΣ. Σ", "é́ éa.", "a b.   c", "12,5. 3.", "\t\tx y\t", "x.. y,, ",
    "中文. 한글, ", "a　b", "'s 's.", "ǅ. ŉ, ß. ﬁ,", "</s> <s> <unk> <0x0A>", "▁ ▁x", "​", "word " * 9000, "x" * 3000, "same", "same",
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "a", 1) for i, text in enumerate(ODD)] + [(7, "again seven", "b", 2), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").repartition(3)


def ids_of(data):
    return np.frombuffer(data, dtype="<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_library(folder, name):
    encoder = TokenIds(f"{folder}/{name}", keep=3)
    letters = random.Random(5)
    mixed = ["".join(letters.choices("ab É.,'s \n12-İ\t", k=40)) for _ in range(400)]
    for texts in ([t or "" for t in ODD], mixed[:200], mixed):
        want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [ids_of(ids) for ids in encoder.encode(texts)] == want


def test_counts_are_those_of_the_library(docs, folder):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    want = sorted((str(r["doc_id"]), len((r["text"] or "").encode()), len(model.encode(r["text"] or ""))) for r in docs.collect())
    got = count_tokens(docs, f"{folder}/piece_bpe_32k.model").collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in got) == want


def test_plan_places_every_piece_once():
    numbers = random.Random(1)
    for lengths in ([5] * 3, [4096] * 4, [100] * 1000, [numbers.randint(1, 4096) for _ in range(5000)], []):
        histogram = {n: lengths.count(n) for n in set(lengths)}
        placed, packs = defaultdict(int), 0
        for count, pattern in plan_packs(histogram, 4096):
            assert count > 0 and sum(n * copies for n, copies in pattern) <= 4096
            packs += count
            for n, copies in pattern:
                placed[n] += count * copies
        assert placed == histogram
        assert packs * 4096 <= 1.02 * sum(lengths) + 4096


def test_packed_pieces_hold_every_document(docs, folder):
    tokenizer = f"{folder}/word_bpe_49k.json"
    library = TokenIds(tokenizer).tokenizer
    texts = defaultdict(list)
    for row in docs.collect():
        texts[row["doc_id"]].append(library.encode(row["text"] or "", add_special_tokens=False).ids + [2])
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in pack_documents(docs, tokenizer, end_id=2).collect():
        pieces[row["doc_id"]].append((row["start"], row["length"], row["doc_tokens"], row["ids_crc32"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    crc = lambda ids: zlib.crc32(np.array(ids, dtype="<u4").tobytes())
    for doc_id, wanted in texts.items():
        want = [(at, len(ids[at : at + 4096]), len(ids), crc(ids[at : at + 4096])) for ids in wanted for at in range(0, len(ids), 4096)]
        assert sorted(pieces[doc_id]) == sorted(want)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096


def test_reader_decompresses_only_the_frame_it_needs():
    out = io.BytesIO()
    writer = TokenFileWriter(out, frame_bytes=400)
    texts = {k: np.arange(k, 3 * k, dtype="<u4").tobytes() for k in range(60)}
    for k, ids in texts.items():
        writer.add(k, ids)
    writer.close()
    reader = TokenFileReader(out, out.tell())
    assert len(reader.starts) > 10
    assert all(reader.find(k) == [ids] for k, ids in texts.items()) and reader.find(99) == []
    damaged = bytearray(out.getvalue())
    damaged[int(reader.ends[3]) - 1] ^= 1
    reader = TokenFileReader(io.BytesIO(damaged), len(damaged))
    assert reader.frame(2)
    with pytest.raises(Exception):
        reader.frame(3)


def test_token_files_round_trip(docs, folder):
    tokenizer = f"{folder}/byte_bpe_50k.json"
    library = TokenIds(tokenizer).tokenizer
    want = defaultdict(list)
    for row in docs.collect():
        want[row["doc_id"]].append(library.encode(row["text"] or "", add_special_tokens=False).ids + [0])
    files = write_token_files(docs, tokenizer, end_id=0)
    rows = sorted(read_token_files(files).collect(), key=lambda r: r["start"])
    place = 0
    for row in rows:
        assert row["start"] == place and ids_of(row["ids"]) in want[row["doc_id"]] and row["n_tokens"] == len(row["ids"]) // 4
        place += row["n_tokens"]
    ids = [row["doc_id"] for row in rows]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i) and len(rows) == docs.count()


def test_marginals_equal_the_sum_over_all_paths():
    numbers = np.random.default_rng(3)
    scores, moves = numbers.normal(size=(2, 5)), numbers.normal(size=(2, 2))
    toxic, moved = marginals(scores, moves)
    total_moves = np.zeros((2, 2))
    for k in range(2):
        weight, hits, path_moves = 0.0, np.zeros(5), np.zeros((2, 2))
        for path in np.ndindex(*[2] * 5):
            w = np.exp(scores[k] @ path + sum(moves[a, b] for a, b in zip(path, path[1:])))
            weight, hits = weight + w, hits + w * np.array(path)
            for a, b in zip(path, path[1:]):
                path_moves[a, b] += w
        assert np.allclose(toxic[k], hits / weight)
        total_moves += path_moves / weight
    assert np.allclose(moved, total_moves)


def test_toxic_words_are_found_in_unseen_documents(spark):
    numbers = random.Random(2)
    plain = ["".join(numbers.choices("abdeghilmnorstu", k=numbers.randint(3, 8))) for _ in range(300)]
    rows, labels = [], []
    for i in range(400):
        words = numbers.choices(plain, k=60)
        if i % 5 == 0:
            words[numbers.randrange(60)] = numbers.choice(["Zounderkite", "zoundering", "zoundered"])
        rows.append((i, " ".join(words), "x"))
        if i < 300:
            labels.append((i, int(i % 5 == 0)))
    rows += [(900, None, "x"), (901, "", "x"), (902, "12 ...", None), (903, "a zounderful day", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    truth = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity_of_documents(docs, truth).collect()}
    assert all((got[i]["score"] >= 0.7) == (i % 5 == 0) for i in range(400))
    assert [got[i]["score"] for i in (900, 901, 902)] == [0, 0, 0]
    assert [(s["start"], s["end"]) for s in got[903]["spans"]] == [(2, 12)]
    assert toxicity_of_documents(docs, truth.limit(0)).where("score > 0.5").count() == 0


def test_empty_tables(docs, folder):
    empty = docs.limit(0)
    assert count_tokens(empty, f"{folder}/piece_bpe_32k.model").count() == 0
    assert token_pieces(empty, f"{folder}/word_bpe_49k.json", 2).count() == 0
    assert pack_documents(empty, f"{folder}/word_bpe_49k.json", 2).count() == 0
    assert read_token_files(write_token_files(empty, f"{folder}/byte_bpe_50k.json", 0)).count() == 0


def test_field_learns_from_short_texts():
    # Made-up comments; "grobnak" stands for an insult.
    calm = "the table stands near an open window with green flowers".split()
    texts = [" ".join(calm[i % 5 : i % 5 + 4] + ["grobnak"] * (i % 4 == 0) + [f"x{chr(97 + i % 26)}{chr(97 + i // 26)}"]) for i in range(200)]
    field = fit_field(texts, [int(i % 4 == 0) for i in range(200)])
    tagged = marginals(np.array([[field.emission(w) for w in ("table", "grobnak", "window")]]), field.moves)[0][0]
    assert tagged[1] > 0.7 and max(tagged[0], tagged[2]) < 0.3
