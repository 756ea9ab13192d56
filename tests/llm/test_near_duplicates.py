"""Components, n-gram join, vector links and the whole pipeline. All rows here are made up for the tests."""

import random
import weakref
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from entree.llm.components import components
from entree.llm.embedding_dedup import link_vectors
from entree.llm.ngram_join import PARTS, SLOTS, added_tables, differing_bits, id_slots, one_of_each_group, shortened, signature, similar_documents, slot_totals

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def smallest_reached(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def texts():
    """Texts with copies, edited copies from slight to heavy, one common passage, and odd ones."""
    random_words = random.Random(4)
    word = lambda: "".join(random_words.choices("abcdefgh", k=5))
    passage = [word() for _ in range(60)]
    rows = []
    for _ in range(12):
        base = [word() for _ in range(random_words.randint(20, 160))]
        for edits in (0, 0, 1, 2, 4, 8, 12):
            copy = list(base)
            for _ in range(edits):
                copy[random_words.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [" ".join(passage + [word() for _ in range(k)]) for k in range(0, 60, 3)]
    rows += [None, "", " \n", "one", "ONE ", "two words", "two  words", "a b c d", "a b c d e", "x " * 4000, "x " * 90]
    random_words.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, t, None, f"s{i % 3}", i) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[5], (None, "one", None, None, None)], SCHEMA)


def word_sets(words):
    sets = {}
    for i, text in enumerate(texts()):
        own = (text or "").lower().split()
        runs = {tuple(own[k : k + words]) for k in range(len(own) - words + 1)} or ({tuple(own)} if own else set())
        sets[3 * i + 1] = runs
    return sets


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(docs, words, percent):
    sets = word_sets(words)
    similar = lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0
    label = smallest_reached(sets, [(a, b) for a, b in combinations(sets, 2) if similar(a, b)])
    rows = similar_documents(docs, words, percent).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if row["doc_id"] is not None:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), label[row["doc_id"]])
        else:
            assert row["component_id"] is None
    kept = {r["doc_id"] for r in one_of_each_group(docs, words, percent).collect()} - {None}
    assert kept == set(label.values())


def test_signatures_never_differ_by_more_than_their_sets():
    random = np.random.default_rng(6)
    for n, m, common in ((0, 5, 0), (30, 30, 28), (900, 1300, 800), (5000, 1500, 1400), (40000, 900, 0), (3000, 3000, 3000)):
        x, y, both = (random.integers(0, 1 << 63, k, dtype=np.uint64) for k in (n - common, m - common, common))
        differing = differing_bits(signature(np.concatenate([x, both])), signature(np.concatenate([both, y])))
        assert differing <= len(x) + len(y) and (differing > 0 or common == n == m)
        short = shortened([signature(np.concatenate([x, both])), signature(np.concatenate([both, y]))]).view(np.uint64)
        assert np.bitwise_count(short[0] ^ short[1]).sum() <= differing


def test_count_tables_are_added_one_batch_at_a_time(spark):
    packed, seen = zlib.compress(np.ones(SLOTS // PARTS, dtype=np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()), []

    def tables():
        for _ in range(6):
            assert sum(batch() is not None for batch in seen) <= 1
            batch = pa.RecordBatch.from_pydict({"part": [3, 3], "counts": [packed, packed]})
            seen.append(weakref.ref(batch))
            yield batch
            del batch

    (total,) = added_tables(tables())
    assert total["part"].to_pylist() == [3] and set(np.frombuffer(total["counts"][0].as_py(), dtype=np.uint32)) == {12}
    ids = spark.range(0, 3000, 1, 40).selectExpr("id % 1000 as id")
    want = np.bincount(id_slots(pa.array(range(1000))), minlength=SLOTS) * 3
    assert (slot_totals(ids, lambda batches: (id_slots(batch.column(0)) for batch in batches)) == want).all()


def test_components_of_chains_and_stars(spark):
    numbers = random.Random(8)
    links = [(k, k + 1) for k in range(100, 140)] + [(200, k) for k in range(201, 230)] + [(7, 7)]
    links += [(numbers.randint(300, 400), numbers.randint(300, 400)) for _ in range(60)]
    numbers.shuffle(links)
    want = smallest_reached({i for link in links for i in link}, links)
    got = {r["id"]: r["component_id"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {i for a, b in links if a != b for i in (a, b)}
    assert got == {i: c for i, c in want.items() if i in linked}


@pytest.mark.parametrize("block_rows", [20, 1500])
def test_vector_links_equal_those_of_all_pairs(spark, block_rows):
    numbers = np.random.default_rng(6)
    centres = numbers.normal(size=(30, 16))
    vectors = np.concatenate([c + s * numbers.normal(size=(12, 16)) for c, s in zip(centres, np.linspace(0.05, 0.6, 30))])
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 40, 0), 3 * vectors[5:6]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame([*rows, rows[3]], "vec_id long, embedding array<float>, id int")
    exact = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = exact @ exact.T >= 0.9
    label = smallest_reached(range(len(rows)), [(int(a), int(b)) for a, b in np.argwhere(close)])
    got = link_vectors(table, 0.9, leaf_rows=100, block_rows=block_rows).collect()
    assert len(got) == len(rows) + 1
    found = {r["vec_id"]: r for r in got}
    assert all((found[1000 + i]["n_links"], found[1000 + i]["component_id"]) == (0, 1000 + i) for i in range(len(odd)))
    links = np.array([found[i]["n_links"] for i in range(len(vectors))])
    wanted = close.sum(1) - 1
    assert (links <= wanted).all() and links.sum() >= 0.97 * wanted.sum()
    assert np.mean([found[i]["component_id"] == label[i] for i in range(len(vectors))]) > 0.95


def test_links_within_one_large_group_are_found(spark):
    numbers = np.random.default_rng(3)
    centre = numbers.normal(size=64)
    group = centre / np.linalg.norm(centre) + np.sqrt(0.05 / 64) * numbers.normal(size=(4000, 64))
    vectors = np.concatenate([group, numbers.normal(size=(1000, 64))]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    exact = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    wanted = (exact @ exact.T >= 0.9).sum(1) - 1
    links = np.array([r["n_links"] for r in link_vectors(table, 0.9, leaf_rows=50).orderBy("vec_id").collect()])
    assert (links <= wanted).all() and links.sum() >= 0.97 * wanted.sum()


def test_empty_tables(spark, docs):
    assert similar_documents(docs.limit(0)).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    random_words = random.Random(9)
    word = lambda: "".join(random_words.choices("abcdefgh", k=6))
    clean = [" ".join(word() for _ in range(80)) for _ in range(40)]
    rows = [(i, t, "en", f"s{i % 4}", len(t or "")) for i, t in enumerate([*clean, *clean[:10], "too short", None, "same words here again now " * 20])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.dtypes == spark.createDataFrame([], SCHEMA).dtypes
    assert sorted(r["doc_id"] for r in docs.collect()) == list(range(40))
    places = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p["doc_id"] for p in places} <= set(range(40)) and len(places) >= 20
