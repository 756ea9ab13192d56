import hashlib
import math

from pyspark.sql import functions as F

from entree.functions import encode_label_expr, parse_decimal, parse_integer, split_bucket


def h(p, n):
    if p == 0 or n == 0:
        return 0.0
    a, b = p / (p + n), n / (p + n)
    return -(a * math.log2(a) + b * math.log2(b))


def test_split_bucket_matches_python_md5(spark):
    ids = [0, 1, 42, 8670, 911320502, -5, 2**62]
    df = spark.createDataFrame([(i,) for i in ids], "record_id long")
    got = {r[0]: r[1] for r in df.select("record_id", split_bucket("record_id", 42)).collect()}
    for i in ids:
        expected = int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 10000
        assert got[i] == expected


def test_split_bucket_two_keys(spark):
    df = spark.createDataFrame([(7, 3)], "a long, b int")
    got = df.select(split_bucket(["a", "b"], 42)).first()[0]
    assert got == int(hashlib.md5(b"42:7:3").hexdigest()[:8], 16) % 10000


def test_encode_label_is_exact(spark):
    # Label texts made up for the test, including dirty variants.
    texts = ["M", "m", " M", "M ", "malignant", "B", "", "?", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(encode_label_expr("d")).collect()]
    assert got == [1, 0, 0, 0, 0, 0, 0, 0, 0]


def test_parse_decimal_and_integer(spark):
    cases = {
        "1.5": 1.5, " 2 ": 2.0, "-3.25e2": -325.0, "+.5": 0.5, "7.": 7.0, "1E-3": 0.001,
        "NaN": None, "nan": None, "inf": None, "abc": None, "n/a": None, "-": None, "?": None, "": None,
        "1,2": None, "0x10": None, "1e": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", parse_decimal("t")).collect()}
    assert got == cases
    ints = {"12": 12, " 7 ": 7, "-3": -3, "1.0": None, "x": None, "99999999999999999999": None}
    df = spark.createDataFrame([(k,) for k in ints], "t string")
    got = {r[0]: r[1] for r in df.select("t", parse_integer("t")).collect()}
    assert got == ints


def test_next_within_key_handles_a_hot_key(spark):
    import random

    from entree.operators.ordering import next_within_key

    rng = random.Random(5)
    # One key holds most rows, cut into slices of ten values.
    rows = [(1 if i % 3 else rng.randint(2, 20), i, rng.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, id long, t long")
    got = {r.id: r.nxt for r in next_within_key(df, "k", ["t", "id"], "t", "nxt", F.floor(F.col("t") / 10)).collect()}
    by_key = {}
    for k, i, t in rows:
        by_key.setdefault(k, []).append((t, i))
    expected = {}
    for k, items in by_key.items():
        items.sort()
        for pos, (t, i) in enumerate(items):
            expected[i] = items[pos + 1][0] if pos + 1 < len(items) else None
    assert got == expected
