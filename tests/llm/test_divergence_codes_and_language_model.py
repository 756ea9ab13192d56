"""Source divergence, vector codes and the language model against plain-Python versions. All rows are made up for the tests."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from entree.llm import queries
from entree.llm.source_divergence import source_divergence
from entree.llm.state_language_model import StateModel, first_tokens, score_texts
from entree.llm.vector_codes import compress_vectors

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
ODD_TEXTS = [None, "", " \n", "É É'É ß-SS", "a\x1cb\x00c", "Straße STRASSE İ"]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def divergence_by_term(rows, min_docs, top):
    """The audit with every term compared for every pair of sources."""
    counts, docs_with = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [lower(t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs_with[lang or ""].update(set(terms))
    out, apart = [], lambda p, q: (p - q) ** 2 // (p + q)
    for lang, found in docs_with.items():
        kept = [t for t, n in found.items() if n >= min_docs]
        own = {source: c for (of, source), c in counts.items() if of == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        shares, whole = {s: share(c) for s, c in own.items()}, share(sum(own.values(), Counter()))
        for s, p in shares.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s]
            terms = [(-apart(p[t], whole[t]), t.encode()) for t in kept if own[s][t] and p[t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


def test_source_divergence_equals_a_comparison_term_by_term(spark):
    random = np.random.default_rng(1)
    rows = []
    for i in range(400):
        words = [f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in random.zipf(1.4, 60) % 300]
        rows.append((["en", "de", None, "en"][i % 4], None if i % 11 == 0 else f"s{i % 7}", " ".join(words).upper() if i % 3 else "é ".join(words)))
    rows += [("en", "texts odd", t) for t in ODD_TEXTS] * 2 + [("en", "silent", None), ("xx", "a", "few words"), ("xx", "b", None), rows[0]]
    docs = spark.createDataFrame([(i, *row, "x") for i, row in enumerate(rows)], "doc_id long, lang string, source string, text string, term string")
    got = sorted(tuple(r) for r in source_divergence(docs, min_docs=3, top_terms=5).collect())
    assert got == divergence_by_term(rows, 3, 5)
    assert source_divergence(docs.where("false")).count() == 0


def codes_by_full_search(rows, n_parts, n_entries, rounds):
    """Lloyd rounds in which every part is compared with every entry, in Python's integers."""
    kept = sorted(((i, label, [math.floor(1024 * x) for x in v]) for i, v, label in rows), key=lambda r: (r[0], r[2]))
    length = len(kept[0][2]) // n_parts
    parts = [[v[k * length : (k + 1) * length] for k in range(n_parts)] for _, _, v in kept]
    books = [[own[k] for own in parts[:n_entries]] for k in range(n_parts)]
    for turn in range(rounds + 1):
        near = [[min((sum((a - b) ** 2 for a, b in zip(p, e)), j) for j, e in enumerate(books[k])) for k, p in enumerate(own)] for own in parts]
        for k in range(n_parts if turn < rounds else 0):
            for j in range(len(books[k])):
                members = [own[k] for own, found in zip(parts, near) if found[k][1] == j]
                if members:
                    books[k][j] = [sum(x) // len(members) for x in zip(*members)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, [j for _, j in found], [d for d, _ in found]) for (i, _, _), found in zip(kept, near)), books, digest


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(2)
    rows = [(i, (random.integers(-9, 9, 8) / random.choice([1, 7, 1024])).tolist(), i % 3 or None) for i in range(120)]
    return rows + [(200 + i, rows[5][1], None) for i in range(30)] + [rows[7]]


def test_vector_codes_equal_a_full_search(spark, vectors):
    bad = [(1, None, 1), (2, [], 1), (3, [1.0] * 7 + [math.nan], 1), (4, [1.0] * 7 + [math.inf], None), (5, [1.0] * 7 + [None], 1), (6, [1.0] * 4, 1), (7, [1e30] * 8, 1)]
    schema = "vec_id long, embedding array<double>, codes string"
    df = spark.createDataFrame([(i, v, str(x)) for i, v, x in vectors + bad], schema).withColumnRenamed("codes", "row")
    coded, books = compress_vectors(df, n_parts=4, n_entries=16, rounds=3)
    want, want_books, _ = codes_by_full_search(vectors, 4, 16, 3)
    assert sorted((r["vec_id"], r["codes"], r["errors"]) for r in coded.collect()) == want
    assert [book.tolist() for book in books] == want_books
    assert compress_vectors(df.where("false"))[0].count() == 0


def test_vector_code_report(spark, vectors, tmp_path):
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    vectors = [(i, np.float32(v).tolist(), label) for i, v, label in vectors]
    want, _, digest = codes_by_full_search(vectors, 4, 256, 4)
    got = queries.vector_codes(spark, str(tmp_path)).collect()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in got) == [(i, bytes(c).hex(), sum(e)) for i, c, e in want]
    label, errors = {i: label for i, _, label in vectors}, Counter()
    for i, _, e in want:
        errors[label[i]] += sum(e)
    assert {(label[r["vec_id"]], r["label_error"], r["codebooks_sha256"]) for r in got} == {(k, v, digest) for k, v in errors.items()}


def chance_of(model, classes):
    """The plain forward recursion over one text, without scaling."""
    state = model.start * model.emits[classes[0]]
    for c in classes[1:]:
        state = state @ model.moves * model.emits[c]
    return math.log10(state.sum())


def test_log_chances_are_those_of_the_plain_recursion():
    random = np.random.default_rng(3)
    shares = lambda *shape: (x := random.random(shape) ** 3) / x.sum(-1, keepdims=True)
    model = StateModel(shares(3), shares(3, 3), shares(3, 20).T)
    lengths = np.array([1, 1, 40, 127, 128, 5, 129, 200, 1])
    classes = random.integers(0, 20, lengths.sum())
    got = np.add.reduceat(model.log_chances(classes, first_tokens(lengths)), np.cumsum(lengths) - lengths)
    assert np.allclose(got, [chance_of(model, text) for text in np.split(classes, np.cumsum(lengths)[:-1])])


def test_expected_counts_are_those_of_all_paths():
    random = np.random.default_rng(4)
    shares = lambda *shape: (x := random.random(shape)) / x.sum(-1, keepdims=True)
    model, classes, want = StateModel(shares(2), shares(2, 2), shares(2, 5).T), random.integers(0, 5, 7), np.zeros((8, 2))
    for path in np.ndindex(*[2] * 7):
        moves = list(zip(path, path[1:]))
        chance = model.start[path[0]] * math.prod(model.emits[c, s] for c, s in zip(classes, path)) * math.prod(model.moves[m] for m in moves)
        np.add.at(want, (classes, list(path)), chance)
        np.add.at(want, ([5 + a for a, _ in moves], [b for _, b in moves]), chance)
        want[7, path[0]] += chance
    got = model.expected_counts(classes, first_tokens(np.array([7])))
    total = want[:5].sum() / 7
    assert np.allclose(np.vstack([got[:5], got[-3:]]), want / total)


def test_texts_are_counted_exactly_and_predicted_better_than_by_counts_alone(spark):
    random, words = np.random.default_rng(5), [[f"{a}{i}" for i in range(300)] for a in "xyz"]
    texts = ODD_TEXTS + ["a  B\tb\r\n\x0b c\x1fd\x85e "] + [" ".join(random.choice(words[i % 3], 150)) for i in range(700)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 1)], "doc_id long, text string, block int")
    got = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 4 != 1, n_states=3, rounds=8).collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", lower(t or "")) + ["end of text"] for i, t in enumerate(texts)}
    known = Counter(w for i, own in tokens.items() if i % 4 != 1 for w in own)
    n, base = sum(known.values()), lambda own: sum(math.log10((known[w] + 1) / (sum(known.values()) + len(known) + 1)) for w in own)
    for i, own in tokens.items():
        row = got[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in known for w in own), n)
        assert row["base_score"] == pytest.approx(base(own))
    assert len(got) == len(texts) + 1 and got[None]["learn"] is False
    held_out = [r for r in got.values() if r["doc_id"] and r["doc_id"] > 6 and r["doc_id"] % 4 == 1]
    assert all(r["score"] > r["base_score"] + 40 for r in held_out)
    assert score_texts(docs.where("false"), F.lit(True)).count() == 0
    assert {r["n_known"] for r in score_texts(docs, F.lit(False)).collect()} == {0}
