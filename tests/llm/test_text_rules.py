"""Line removal, quality rules, licence scan and source mixing against plain-Python versions.

All texts here are made up for the tests.
"""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from entree.llm.license_scan import PHRASES, find_licenses
from entree.llm.line_dedup import LineRuns, keep_own_lines, line_hashes, remove_shared_lines
from entree.llm.quality_rules import judge_quality, keep_good_documents
from entree.llm.source_mix import mix_sources, mixed_documents, slots, taken_words

SPACES = " \t\n\x0b\f\r"
LONG = "This Line is long enough to count as one that Documents share, É."
SCHEMA = "doc_id long, text string, source string, _surplus string, host string, row int"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def texts():
    rows = [None, "", "\n\n", "  \t ", "one word", "a\x1cb c", " x y z"]
    rows += [f"{LONG}\nown line {i}\n \t{LONG.replace('L', 'l')} \r" for i in range(6)]
    rows += [f"{LONG.replace('É', 'é')}\n{i}" for i in range(4)]
    rows += [" ".join(WORDS[(i * k + k * k) % len(WORDS)] for i in range(60 + k)) for k in range(1, 9)]
    rows += ["the same five words here " * 9, "x y z " * 2000 + " ".join(map(str, range(3000)))]
    rows += ["Under the MIT license. under the mit license!", "Apache License, Version 2.0 cc-by-nc cc by nc nc", "cc by", "under the mit  éLicense"]
    rows += ["same row"] * 3
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 4}", "x", "y", i) for i, t in enumerate(texts())]
    rows += [rows[-1], (None, "no id here " + LONG, "s1", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df):
    out = defaultdict(list)
    for row in df.collect():
        out[row["doc_id"]].append(row)
    return out


def test_shared_lines_stay_in_the_last_document_only(spark, docs):
    holders = defaultdict(set)
    key = lambda line: ascii_lower(line.strip(SPACES))
    for i, text in enumerate(texts()):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    got = by_id(remove_shared_lines(docs))
    assert sum(map(len, got.values())) == docs.count()
    for i, text in enumerate(texts()):
        lines = (text or "").split("\n")
        gone = lambda k: len(k) >= 40 and len(holders[k]) >= 5 and max(holders[k]) != i
        kept = [line for line in lines if not gone(key(line))]
        for row in got[i]:
            assert (row["text"], row["n_lines"], row["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
            assert row["host"] == "y"
    assert got[None][0]["n_dropped"] == 0


def test_runs_are_merged_and_new_lines_found(spark, docs):
    runs = LineRuns(spark, fanout=2)
    for part in range(4):
        lines = line_hashes(docs.where(F.col("doc_id") % 4 == part))
        new = runs.add(lines)
        if part == 0:
            assert new.count() == lines.count()
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert runs.add(line_hashes(docs.limit(0))).count() == 0
    again = runs.add(line_hashes(docs))
    assert again.count() == 0


def test_quality_measures(docs):
    got = by_id(judge_quality(docs))
    for i, text in enumerate(texts()):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for k in range(len(words) - 4):
            places[tuple(words[k : k + 5])].append(k)
        repeated = len({k + j for at in places.values() if len(at) > 1 for k in at for j in range(5)})
        filled = [line for line in text.split("\n") if line.strip(SPACES)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), repeated)
        for row in got[i]:
            assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want, i
            assert row["base_failed"] == (len(words) < 10 or 100 * repeated > 20 * len(words))
            assert row["kept"] == (not row["base_failed"])


def test_documents_of_boilerplate_are_rejected(spark):
    menu = "home about contact imprint privacy terms help search sign in and more"
    own = [" ".join(f"{w}{i}" for w in WORDS) for i in range(8)]
    rows = [(i, f"{menu}\nextra{i}", "shop") for i in range(6)] + [(10 + i, f"{menu}\n{own[i]}", "shop") for i in range(4)]
    rows += [(20, f"{menu}\nother", "blog")] + [(30 + i, own[7], "shop") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in keep_good_documents(docs, max_docs=5, max_boilerplate=0.9).collect()}
    assert kept == {0, 10, 11, 12, 13, 20} | {30 + i for i in range(9)}


@pytest.mark.parametrize("size", [60, 600])
def test_boilerplate_is_a_share_of_the_host(spark, size):
    own = lambda i: " ".join(f"{w}{i}" for w in WORDS)
    menu, rare = "home about contact imprint privacy terms help search sign in and more", own("rare")
    texts = {1: lambda i: f"{menu}\nx{i}", 2: lambda i: f"{menu}\n{own(i)}", 3: lambda i: f"{rare}\n{i}" if i % 5 == 0 else own(i)}
    rows = [(i, texts.get(i % 6, own)(i), "shop") for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["text"] for r in keep_good_documents(docs).collect()}
    assert set(kept) == {i for i in range(size) if i % 6 != 1 or i == 1}
    for i, text, _ in rows:
        if i in kept and i != 1:
            assert kept[i] == text.removeprefix(f"{menu}\n")


def test_documents_with_few_words_left_are_rejected(spark):
    menu, own = "home about contact imprint privacy terms help search", " ".join(WORDS[:12])
    rows = [(i, f"{menu}\n{own} {i}", "shop") for i in range(20)] + [(20, f"{menu}\nfive words of its own", "shop")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    assert [i for i, r in judged.items() if not r["kept"]] == [20]
    assert not judged[20]["base_failed"] and judged[20]["text"] == "five words of its own" and judged[0]["text"] == rows[0][1]


def test_columns_keep_their_values_whatever_their_names(spark):
    names = ["n_words", "_taken", "_words", "kept", "n_lines", "_surplus", "_kept", "common", "host", "given_1"]
    rows = [(i, f"{LONG}\n{' '.join(WORDS)} {i}", "s", *[f"{name} {i}" for name in names]) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{name} string" for name in names))
    for operator in (keep_good_documents, keep_own_lines):
        left = operator(docs)
        assert left.columns == docs.columns
        got = {r["doc_id"]: r for r in left.collect()}
        assert {i: tuple(r[3:]) for i, r in got.items()} == {row[0]: row[3:] for row in rows}
        assert sum(r["text"].startswith(LONG) for r in got.values()) == 1
    assert {r["n_words"] for r in judge_quality(docs).collect()} == {len(f"{LONG} x".split()) + len(WORDS)}
    assert {r["n_lines"] for r in remove_shared_lines(docs).collect()} == {2}


def test_license_phrases(docs):
    got = by_id(find_licenses(docs))
    for i, text in enumerate(texts()):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
        want = {}
        for label, phrase in PHRASES.items():
            phrase = phrase.split()
            at = [k for k in range(len(words)) if words[k : k + len(phrase)] == phrase]
            if at:
                want[label] = (len(at), at[0], at[-1])
        for row in got[i]:
            assert row["n_words"] == len(words)
            assert {s["label"]: (s["n_places"], s["first_word"], s["last_word"]) for s in row["spans"] if s["exact"]} == want


def test_edited_notice_is_found(spark):
    notice = (
        "Intro words. Redistribution and use in source and binary forms, with or without any modification, are permitted "
        "provided that the following conditions are met: none. Redistribution of flour is another matter."
    )
    docs = spark.createDataFrame([(1, notice), (2, "source and binary forms are met")], "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in find_licenses(docs).collect()}
    assert [s["label"] for s in spans[1]] == ["bsd-text"] and spans[1][0]["first_word"] == 2
    assert spans[2] == []


def plain_targets(sizes, weights, most):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while open_:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > most * sizes[s]}
        target |= {s: most * sizes[s] for s in over} if over else share
        open_ = open_ - over if over else set()
    return target


@pytest.mark.parametrize("block_words", [7, 128])
def test_mix_meets_its_targets(docs, block_words):
    rows = mix_sources(docs, block_words=block_words).withColumn("taken", taken_words(F.col("pieces"))).collect()
    assert len(rows) == docs.count()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        sizes[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        assert row["taken"] <= 3 * row["size"]
    want = plain_targets(dict(sizes), (5, 2, 1), 3)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(want[row["source"]])
    for source, n in taken.items():
        assert abs(n - want[source]) <= 1
    again = mix_sources(docs.repartition(5), block_words=block_words).collect()
    assert sorted(map(str, again)) == sorted(str(r[:-1]) for r in rows) or {str(r["pieces"]) for r in again} == {str(r["pieces"]) for r in rows}


def test_each_source_and_seed_has_its_own_order_of_blocks(spark):
    n, more = 166_667, 40_000
    targets = spark.createDataFrame([(s, 4 * n - 1, 4.0 * (n + more) - 1) for s in "ab"], "source string, source_size long, target double")
    taken = defaultdict(list)
    for seed in (0, 1):
        for row in slots(targets, 4, 65536, seed).select("source", "pass", "block").collect():
            taken[seed, row["source"], row["pass"]].append(row["block"])
    for seed, source in ((0, "a"), (0, "b"), (1, "a"), (1, "b")):
        assert sorted(taken[seed, source, 0]) == list(range(n))
        part = taken[seed, source, 1]
        tenths = [sum(10 * block // n == k for block in part) for k in range(10)]
        assert len(set(part)) == more and min(tenths) > 0.9 * more / 10 and max(tenths) < 1.1 * more / 10
    assert len({frozenset(blocks) for (_, _, turn), blocks in taken.items() if turn == 1}) == 4


def test_mixed_documents_hold_the_taken_words(spark):
    texts = [(i, " ".join(f"w{i}.{k}\n" for k in range(30 + i)), f"s{i % 3}") for i in range(12)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    want = {r["doc_id"]: r["n"] for r in mix_sources(docs).select("doc_id", taken_words(F.col("pieces")).alias("n")).collect()}
    got = defaultdict(int)
    for row in mixed_documents(docs).collect():
        assert row["text"] in dict((i, t) for i, t, _ in texts)[row["doc_id"]]
        got[row["doc_id"]] += len(row["text"].split())
    assert got == {i: n for i, n in want.items() if n}


def test_mixed_documents_never_join_distant_passages(spark):
    texts = {i: " ".join(f"w{i}.{k}" for k in range(3000)) for i in range(30)}
    rows = [(i, t, f"s{i % 3}", i, str(i), i) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row int, text_hash string, runs int")
    want = {r["doc_id"]: r["n"] for r in mix_sources(docs).select("doc_id", taken_words(F.col("pieces")).alias("n")).collect()}
    mixed = mixed_documents(docs).collect()
    assert all(r["text"].strip() in texts[r["doc_id"]] and (r["row"], r["text_hash"], r["runs"]) == (r["doc_id"], str(r["doc_id"]), r["doc_id"]) for r in mixed)
    assert any(len(r["text"].split()) < 3000 for r in mixed)
    taken = defaultdict(int)
    for r in mixed:
        taken[r["doc_id"]] += len(r["text"].split())
    assert taken == {i: n for i, n in want.items() if n}


def test_empty_tables(docs):
    empty = docs.limit(0)
    for operator in (remove_shared_lines, judge_quality, keep_good_documents, find_licenses, mix_sources, mixed_documents):
        assert operator(empty).count() == 0


def test_hash_of_kept_text_is_that_of_its_bytes(spark):
    row = spark.createDataFrame([("é\n",)], "text string").select(F.sha2("text", 256)).first()
    assert row[0] == hashlib.sha256("é\n".encode()).hexdigest()
