"""The best of all cuts of each feature, found along its sorted values without sorting a feature in one task.

Distinct values are dealt into slices by rough percentiles. Class counts run along each slice on their own, and
a small table with one row per slice carries the totals of the slices before it, and the first value after it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entree.functions.entropy import binary_entropy, child_entropy, information_gain_expr
from entree.operators.features import resolve_features
from entree.operators.prepare import unpivot_features

CUT_SCHEMA = (
    "feature_idx int, threshold double, gain double, left_pos bigint, left_neg bigint, "
    "right_pos bigint, right_neg bigint, midrange_gain double"
)


def running_counts(values: DataFrame, slices: int) -> DataFrame:
    """Candidates of every ``(feature_idx, value)``: the distinct ``(value, label)`` pairs up to and above the value.

    ``values`` has one row per feature and distinct value with its rows per class, ``n_pos`` and ``n_neg``. Adds the
    four side counts, ``next_value`` (null for the last), the feature's ``midrange`` and its rows per class.
    """
    shares = [k / slices for k in range(1, slices)]
    # Borders are fixed on the driver (their number is set by ``slices``), so that a repeated task finds the same ones.
    borders = values.groupBy("feature_idx").agg(F.percentile_approx("value", shares or [0.5]).alias("borders")).collect()
    borders = values.sparkSession.createDataFrame([(r[0], r[1]) for r in borders], "feature_idx int, borders array<double>")
    sliced = values.join(borders, "feature_idx").select(
        "feature_idx", "value", "n_pos", "n_neg",
        F.size(F.filter("borders", lambda b: b < F.col("value"))).alias("slice"),
        *[(F.col(f"n_{c}") > 0).cast("long").alias(c) for c in ("pos", "neg")],
    )
    totals = sliced.groupBy("feature_idx", "slice").agg(
        *[F.sum(c).alias(f"slice_{c}") for c in ("pos", "neg", "n_pos", "n_neg")], F.min("value").alias("first"), F.max("value").alias("last")
    )
    feature, order = Window.partitionBy("feature_idx"), Window.partitionBy("feature_idx").orderBy("slice")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        "feature_idx", "slice",
        *[F.coalesce(F.sum(f"slice_{c}").over(before), F.lit(0)).alias(f"before_{c}") for c in ("pos", "neg")],
        *[F.sum(f"slice_{c}").over(feature).alias(f"all_{c}") for c in ("pos", "neg", "n_pos", "n_neg")],
        F.lead("first").over(order).alias("next_first"),
        ((F.min("first").over(feature) + F.max("last").over(feature)) / 2).alias("midrange"),
    )
    along = Window.partitionBy("feature_idx", "slice").orderBy("value")
    left = {f"left_{c}": F.col(f"before_{c}") + F.sum(c).over(along.rowsBetween(Window.unboundedPreceding, 0)) for c in ("pos", "neg")}
    counted = sliced.join(carried, ["feature_idx", "slice"]).withColumns(
        {**left, "next_value": F.coalesce(F.lead("value").over(along), "next_first")}
    )
    return counted.withColumns({f"right_{c}": F.col(f"all_{c}") - F.col(f"left_{c}") for c in ("pos", "neg")})


def best_cuts(df: DataFrame, features, label: str = "label", slices: int | None = None, n_features: int | None = None) -> DataFrame:
    """One row per feature: the cut with the highest gain among all midpoints of neighbouring values.

    Counts and gains follow the ``"distinct"`` rule of :mod:`entree.operators.stats`: sides count distinct
    ``(value, label)`` pairs, the parent counts rows. Gains are compared at 12 places; ties go to the smallest cut.
    ``midrange_gain`` is the gain of the cut halfway between the smallest and the largest value.

    A feature with a single value has no cut, and null in all columns but ``midrange_gain``; without any rows that
    is null as well. ``slices`` is the number of tasks for each feature (by default ``spark.sql.shuffle.partitions``).
    """
    spark = df.sparkSession
    size = resolve_features(df, features, n_features).size
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Adding 0.0 makes -0.0 and 0.0 one value.
    long = unpivot_features(df, features, label=label, n_features=n_features).withColumn("value", F.col("value") + 0.0)
    counts = [F.count_if(F.col("label") == c).alias(n) for c, n in ((1, "n_pos"), (0, "n_neg"))]
    values = long.groupBy("feature_idx", "value").agg(*counts).persist(StorageLevel.MEMORY_AND_DISK)
    sides = ["left_pos", "left_neg", "right_pos", "right_neg"]
    gain = information_gain_expr(binary_entropy("all_n_pos", "all_n_neg"), child_entropy(*sides))
    candidates = running_counts(values, slices).withColumns({"gain": gain, "threshold": (F.col("value") + F.col("next_value")) / 2})
    rank = F.when(F.col("next_value").isNotNull(), F.struct(F.round("gain", 12), -F.col("threshold")))
    best = candidates.groupBy("feature_idx").agg(
        F.max_by(F.struct("threshold", "gain", *sides), rank).alias("cut"),
        F.max_by("gain", F.when(F.col("value") <= F.col("midrange"), F.col("value"))).alias("midrange_gain"),
    )
    # One row per feature comes back, after which the distinct values can go.
    found = {r["feature_idx"]: (*(r["cut"] or [None] * 6), r["midrange_gain"]) for r in best.collect()}
    values.unpersist()
    return spark.createDataFrame([(f, *found.get(f, [None] * 7)) for f in range(size)], CUT_SCHEMA)
