"""Stored tree models: loading, checking and batch scoring with many trees at once.

A model table holds node rows ``model_id, node_id, depth, feature_idx,
threshold, prediction``. Its size is checked before it is read into the
driver, then every model compiles into one routing expression and all
models score a row in the same projection. Rows are multiplied by models
with ``inline`` of an array, so there is no join of data with models and no
shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entree.operators.features import resolve_features
from entree.operators.tree import (
    LEAF_TYPE,
    MAX_EXPRESSION_NODES,
    Tree,
    check_expression_size,
    node_depth,
    validate_tree,
)

log = logging.getLogger(__name__)

MODEL_NODE_COLUMNS = ["model_id", "node_id", "depth", "feature_idx", "threshold", "prediction"]


def load_models(nodes: DataFrame, n_features: int | None = None, max_nodes: int = MAX_EXPRESSION_NODES) -> dict[str, Tree]:
    """Read a model node table into ``{model_id: Tree}``.

    Repeated ``(model_id, node_id)`` rows are copies and count once. The
    node count is checked with an aggregate before anything is collected,
    so an oversized table fails fast instead of filling the driver.
    Split nodes keep only their split; their stored prediction is not used.
    """
    distinct = nodes.select(*MODEL_NODE_COLUMNS).dropDuplicates(["model_id", "node_id"])
    n = distinct.count()
    if n > max_nodes:
        raise ValueError(f"model table has {n} nodes, more than the {max_nodes} that can be compiled")
    by_model: dict[str, list] = {}
    for r in distinct.collect():
        pred = None if r["feature_idx"] is not None else r["prediction"]
        by_model.setdefault(r["model_id"], []).append(
            (r["node_id"], r["depth"], r["feature_idx"], r["threshold"], None, pred)
        )
    return {m: Tree.from_rows(rows) for m, rows in sorted(by_model.items())}


def check_models(models: Mapping[str, Tree], n_features: int | None = None) -> dict[str, list[str]]:
    """Problems per model; a model is well-formed when its list is empty."""
    return {m: validate_tree(t, n_features) for m, t in models.items()}


def well_formed(models: Mapping[str, Tree], n_features: int | None = None) -> dict[str, Tree]:
    """Only the well-formed models; the others are logged and left out."""
    good = {}
    for m, problems in check_models(models, n_features).items():
        if problems:
            log.warning("model %s is not a well-formed tree: %s", m, "; ".join(problems))
        else:
            good[m] = models[m]
    return good


def score_models(
    rows: DataFrame,
    models: Mapping[str, Tree],
    features,
    keep: Sequence[str] | None = None,
    n_features: int | None = None,
) -> DataFrame:
    """One row per input row and model: ``model_id, *keep, node_id, prediction``.

    ``node_id`` and ``prediction`` are the leaf's; both are null when a
    feature on the row's path is null or NaN, or the path reaches a missing
    node. Malformed models score every row as null.
    """
    feats = resolve_features(rows, features, n_features)
    check_expression_size(models)
    good = well_formed(models, feats.size)
    keep = list(rows.columns if keep is None else keep)
    needed = list(dict.fromkeys(keep + feats.source_columns()))
    rows = rows.select(*needed)
    null_leaf = F.lit(None).cast(LEAF_TYPE)
    per_model = F.array(
        *[
            F.struct(
                F.lit(m).alias("model_id"),
                (good[m].leaf_expression(feats.value) if m in good else null_leaf).alias("leaf"),
            )
            for m in models
        ]
    )
    exploded = rows.select(*keep, F.inline(per_model))
    return exploded.select(
        "model_id", *keep, F.col("leaf.node_id").alias("node_id"), F.col("leaf.prediction").alias("prediction")
    )


def leaf_table(spark: SparkSession, models: Mapping[str, Tree]) -> DataFrame:
    """All leaves: ``model_id, node_id, depth, prediction``."""
    schema = "model_id string, node_id bigint, depth int, prediction int"
    rows = [(m, n.node_id, n.depth, n.prediction) for m, t in models.items() for n in t.leaves()]
    return spark.createDataFrame(rows, schema)


def node_table(spark: SparkSession, models: Mapping[str, Tree]) -> DataFrame:
    """All nodes: ``model_id, node_id, depth``."""
    rows = [(m, n.node_id, n.depth) for m, t in models.items() for n in t.nodes]
    return spark.createDataFrame(rows, "model_id string, node_id bigint, depth int")


def ancestors(node_id: str) -> Column:
    """Array of the node and all its ancestors (node ids, leaf first, root last)."""
    return F.expr(f"transform(sequence(0, length(bin({node_id})) - 1), k -> shiftright({node_id}, k))")


def rules_of_leaves(nodes: DataFrame) -> DataFrame:
    """Every leaf of a model node table with the conditions that lead to it, from the root down.

    Returns ``model_id, node_id, depth, prediction, features_on_path, rule``. Repeated ``(model_id, node_id)`` rows
    are copies. Each leaf joins its ancestors by their ids, so the table may hold any number of models.
    """
    nodes = nodes.select(*MODEL_NODE_COLUMNS).dropDuplicates(["model_id", "node_id"])
    leaves = nodes.where("feature_idx IS NULL").select("model_id", F.col("node_id").alias("leaf"), "depth", "prediction")
    # Each step leads from an ancestor to the next node on the path, which is even on the left side.
    steps = leaves.withColumn("child", F.explode(ancestors("leaf"))).withColumn("node_id", F.shiftright("child", 1))
    splits = nodes.where("feature_idx IS NOT NULL").select("model_id", "node_id", "feature_idx", "threshold")
    side = F.when(F.col("child") % 2 == 0, "<=").otherwise(">")
    condition = F.concat(F.lit("f"), F.col("feature_idx"), F.lit(" "), side, F.lit(" "), F.col("threshold"))
    step = F.struct("node_id", "feature_idx", condition.alias("condition"))
    # A root that is a leaf has no split above it; collect_list leaves out its null.
    paths = steps.join(splits, ["model_id", "node_id"], "left").groupBy("model_id", "leaf", "depth", "prediction").agg(
        F.sort_array(F.collect_list(F.when(F.col("feature_idx").isNotNull(), step))).alias("path")
    )
    return paths.select(
        "model_id", F.col("leaf").alias("node_id"), "depth", "prediction",
        F.col("path.feature_idx").alias("features_on_path"), F.array_join("path.condition", " AND ").alias("rule"),
    )


__all__ = [
    "load_models",
    "check_models",
    "well_formed",
    "score_models",
    "leaf_table",
    "node_table",
    "ancestors",
    "rules_of_leaves",
    "node_depth",
]
