"""How the share of rows that reach each leaf of a tree moves away from the month of its training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def routing_drift(routed: DataFrame, leaves: DataFrame, trained: DataFrame, cutoff: float = 0.1) -> DataFrame:
    """One row per model, month with routed rows, and leaf, with the leaf's share of that month's rows.

    ``routed`` has a row for each scored row (``model_id``, ``month``, ``node_id``), ``leaves`` names each model's
    leaves and ``trained`` its training month (``model_id``, ``training_month``). ``drift`` is the share of a month's
    rows that reach other leaves than in the training month: 0 when nothing moved, 1 when all did. ``drifted`` tells
    whether it exceeds ``cutoff``. Both are null, like ``training_share``, when no row belongs to the training month.

    Rows are counted once; all joins and windows are over these counts.
    """
    counts = routed.where("node_id IS NOT NULL AND month IS NOT NULL").groupBy("model_id", "month", "node_id").agg(F.count("*").alias("n"))
    months = counts.groupBy("model_id", "month").agg(F.sum("n").alias("total"))
    shares = (
        months.join(leaves.select("model_id", "node_id"), "model_id")
        .join(counts, ["model_id", "month", "node_id"], "left")
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
        .withColumn("share", F.col("n") / F.col("total"))
    )
    then = shares.join(trained.withColumnRenamed("training_month", "month"), ["model_id", "month"])
    then = then.select("model_id", "node_id", F.col("n").alias("n_then"), F.col("total").alias("total_then"), F.col("share").alias("training_share"))
    shares = shares.join(then, ["model_id", "node_id"], "left")
    # Differences are added as whole numbers, so that the order of leaves can't change a verdict near the cut-off.
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "total", "n_then", "total_then")}
    apart = F.abs(whole["n"] * whole["total_then"] - whole["n_then"] * whole["total"])
    moved = shares.groupBy("model_id", "month").agg(F.sum(apart).cast("double").alias("apart"), F.max(2.0 * F.col("total") * F.col("total_then")).alias("both"))
    moved = moved.select("model_id", "month", (F.col("apart") / F.col("both")).alias("drift"))
    return shares.join(moved, ["model_id", "month"]).select(
        "model_id", "month", "node_id", "n", "share", "training_share", "drift", (F.col("drift") > cutoff).alias("drifted")
    )
