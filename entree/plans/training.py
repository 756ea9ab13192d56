"""Training and holdout evaluation jobs over the record tables.

The default job validates the records, encodes labels, splits sample IDs
70/30 by a seeded hash, trains a depth-3 entropy tree on the training rows
and scores the test rows. Trees are trained with a few Spark jobs each
(see :mod:`entree.operators.tree`); scoring is one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entree.functions.hashing import split_bucket
from entree.operators import holdout
from entree.operators.evaluate import accuracy, accuracy_columns, confusion_matrix
from entree.operators.forest import fit_forest, forest_votes
from entree.operators.importance import permutation_importance
from entree.operators.surrogates import predict_with_surrogates, rank_surrogates
from entree.operators.tree import (
    NODE_SCHEMA,
    prepare_overlapping_training,
    Tree,
    fit_tree,
    predict,
    predict_grouped,
    prepare_training,
    train,
    train_depths,
    tree_frame,
)
from entree.plans.inputs import (
    DEFAULT_SEED,
    RECORD_FEATURES,
    TRAIN_BUCKETS,
    records,
    split_records,
    valid_labelled_records,
)
from entree.plans.statistics import LINEITEM_FEATURES, lineitem_rows


def train_default_tree(
    spark: SparkSession,
    base_dir: str,
    max_depth: int = 3,
    counting: str = "distinct",
    reuse: str = "tree",
    seed: int = DEFAULT_SEED,
) -> tuple[Tree, DataFrame]:
    """Train on the valid training records; returns the tree and the valid test rows."""
    train_rows, test_rows = split_records(spark, base_dir, seed)
    tree = fit_tree(train_rows, RECORD_FEATURES, max_depth=max_depth, counting=counting, reuse=reuse)
    return tree, test_rows


def fit_tree_job(spark: SparkSession, base_dir: str, max_depth: int = 3, counting: str = "distinct", reuse: str = "tree") -> DataFrame:
    """The node table of the tree trained on the valid training records."""
    tree, _ = train_default_tree(spark, base_dir, max_depth, counting, reuse)
    return tree.to_frame(spark)


def fit_tree_rows_counting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-3 tree with textbook row counting."""
    return fit_tree_job(spark, base_dir, counting="rows")


def fit_tree_path_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-3 tree where each path, not the whole tree, uses a feature once."""
    return fit_tree_job(spark, base_dir, reuse="path")


def fit_tree_depth_5(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-5 tree; late nodes in preorder may run out of features and become leaves."""
    return fit_tree_job(spark, base_dir, max_depth=5)


def predict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid test rows routed through the default tree: ``record_id, loaded_at, node_id, prediction``."""
    tree, test_rows = train_default_tree(spark, base_dir)
    return predict(test_rows.select("record_id", "loaded_at", *RECORD_FEATURES.columns), tree, RECORD_FEATURES).select(
        "record_id", "loaded_at", "node_id", "prediction"
    )


def holdout_scores(spark: SparkSession, base_dir: str, **options) -> tuple[Tree, DataFrame]:
    tree, test_rows = train_default_tree(spark, base_dir, **options)
    scored = predict(test_rows.select("label", *RECORD_FEATURES.columns), tree, RECORD_FEATURES)
    return tree, scored.select("label", "node_id", "prediction")


def holdout_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of the default tree on the test rows."""
    _, scored = holdout_scores(spark, base_dir)
    return confusion_matrix(scored)


def holdout_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout accuracy of the default tree: ``n, n_correct, accuracy``."""
    _, scored = holdout_scores(spark, base_dir)
    return accuracy(scored)


def holdout_report(spark: SparkSession, base_dir: str, **options) -> DataFrame:
    """The whole job as a table, one row per leaf: ``node_id, rule, prediction, n, n_correct``.

    The sums of ``n`` and ``n_correct`` give the holdout accuracy.
    """
    _, report = holdout.holdout_report(records(spark, base_dir), "record_id", RECORD_FEATURES, **options)
    return report


def leaf_rule_text_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leaf rules of the default tree as text: ``node_id, rule, prediction``."""
    tree, _ = train_default_tree(spark, base_dir)
    return spark.createDataFrame(holdout.leaf_rules(tree), holdout.RULE_SCHEMA)


def train_tree_model(spark: SparkSession, base_dir: str, model_id: str = "entree-default", output: str | None = None) -> DataFrame:
    """The default tree's node table with ``model_id``, ready for later scoring jobs.

    With ``output``, the table is written as Parquet partitioned by
    ``model_id`` with dynamic partition overwrite, so storing a model again
    replaces that model's partition only. Thresholds are the exact
    midranges used for routing.
    """
    tree, _ = train_default_tree(spark, base_dir)
    schema = T.StructType([T.StructField("model_id", T.StringType())] + list(NODE_SCHEMA.fields))
    table = spark.createDataFrame([(model_id, *row) for row in tree.rows()], schema)
    if output:
        write_model_table(table, output)
    return table


def write_model_table(table: DataFrame, output: str) -> None:
    """Write node rows partitioned by ``model_id``, replacing only the models written."""
    (
        table.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("model_id")
        .parquet(output)
    )


def surrogate_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record row through the default tree, with stand-ins for missing values: ``record_id, loaded_at, node_id, prediction, n_substituted``.

    The stand-ins are ranked on the training rows that are stored for the tree, so the records are read once to train
    and once to score.
    """
    train_rows, _ = split_records(spark, base_dir)
    ts = prepare_training(train_rows, RECORD_FEATURES)
    try:
        tree = fit_tree(ts, RECORD_FEATURES)
        surrogates = rank_surrogates(ts.obs, tree, ts.stored_features())
    finally:
        ts.release()
    scored = predict_with_surrogates(records(spark, base_dir), tree, surrogates, RECORD_FEATURES)
    return scored.select("record_id", "loaded_at", "node_id", "prediction", "n_substituted")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the default tree's holdout accuracy falls when the values of one feature are shuffled, per feature."""
    tree, test_rows = train_default_tree(spark, base_dir)
    return permutation_importance(test_rows, tree, RECORD_FEATURES)


# ------------------------------------------------------------------- forests


def train_forest(spark: SparkSession, base_dir: str, n_trees: int = 15, output: str | None = None) -> tuple[dict[int, Tree], DataFrame]:
    """A forest trained on the valid training records, and the valid test rows.

    With ``output``, a new folder, the node tables of all trees are written there with their numbers in ``tree``.
    """
    train_rows, test_rows = split_records(spark, base_dir)
    trees = fit_forest(train_rows, "record_id", RECORD_FEATURES, n_trees)
    if output:
        numbered = {(t,): tree for t, tree in trees.items()}
        tree_frame(spark, numbered, ["tree"], T.StructType([T.StructField("tree", T.IntegerType())])).write.parquet(output)
    return trees, test_rows


def forest_vote(spark: SparkSession, base_dir: str, n_trees: int = 15) -> DataFrame:
    """The vote of 15 small trees on every valid test row: ``record_id, loaded_at, label, votes, prediction``."""
    trees, test_rows = train_forest(spark, base_dir, n_trees)
    return forest_votes(test_rows, trees, RECORD_FEATURES, n_trees).select("record_id", "loaded_at", "label", "votes", "prediction")


def forest_report(spark: SparkSession, base_dir: str, n_trees: int = 15, output: str | None = None) -> DataFrame:
    """Holdout accuracy of the forest's vote beside that of the single default tree: ``model, n, n_correct, accuracy``."""
    trees, test_rows = train_forest(spark, base_dir, n_trees, output)
    _, single = holdout_scores(spark, base_dir)
    votes = forest_votes(test_rows, trees, RECORD_FEATURES, n_trees).select("label", "prediction", F.lit("forest").alias("model"))
    return accuracy(votes.union(single.select("label", "prediction", F.lit("single tree"))), by=["model"])


# ------------------------------------------------------------------- sweeps


def depth_sweep(spark: SparkSession, base_dir: str, depths: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Holdout accuracy for each maximum depth.

    The training projection and thresholds are computed and persisted once
    and shared by all depths, which grow in the same passes; the scores of all trees come from one
    projection and one aggregate over the test rows.
    """
    train_rows, test_rows = split_records(spark, base_dir)
    ts = prepare_overlapping_training(train_rows, RECORD_FEATURES, {0: F.lit(True)})
    try:
        trees = {(d,): own[(0,)] for d, own in train_depths(ts, depths).items()}
    finally:
        ts.release()
    depth_arr = F.array(*[F.lit(d) for d in depths])
    exploded = test_rows.select("label", *RECORD_FEATURES.columns, F.explode(depth_arr).alias("max_depth"))
    scored = predict_grouped(exploded, trees, ["max_depth"], RECORD_FEATURES)
    acc = accuracy(scored, by=["max_depth"])
    splits = spark.createDataFrame([(d, len(trees[(d,)].splits())) for d in depths], "max_depth int, n_splits int")
    return splits.join(acc, "max_depth", "left").select(
        F.col("max_depth").cast("int"),
        "n_splits",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"),
        "accuracy",
    )


def _seed_bucket(seed: Column) -> Column:
    text = F.concat_ws(":", seed.cast("string"), F.col("record_id").cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % 10000


def split_seed_sweep(spark: SparkSession, base_dir: str, seeds: Sequence[int] = tuple(range(1, 11))) -> DataFrame:
    """Holdout accuracy of the default tree for each split seed, all seeds trained together.

    Each valid row carries a bit for each seed whose training set it belongs
    to; the trees of all seeds grow in the same Spark jobs, each with its
    own thresholds, and rows are stored once, not once per seed.
    """
    valid = valid_labelled_records(spark, base_dir)
    seed_arr = F.array(*[F.lit(s) for s in seeds])
    tagged = valid.select(
        "label",
        *RECORD_FEATURES.columns,
        F.filter(seed_arr, lambda s: _seed_bucket(s) >= F.lit(TRAIN_BUCKETS)).alias("test_seeds"),
    )
    ts = prepare_overlapping_training(valid, RECORD_FEATURES, {s: split_bucket("record_id", s) < TRAIN_BUCKETS for s in seeds}, group="seed")
    try:
        trees = train(ts)
    finally:
        ts.release()
    test = tagged.select("label", *RECORD_FEATURES.columns, F.explode("test_seeds").alias("seed"))
    scored = predict_grouped(test, trees, ["seed"], RECORD_FEATURES)
    acc = scored.groupBy("seed").agg(*accuracy_columns())
    all_seeds = spark.createDataFrame([(s, ts.sizes.get((s,), 0)) for s in seeds], "seed int, n_train long")
    return all_seeds.join(acc, "seed", "left").select(
        F.col("seed").cast("int"),
        "n_train",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_test"),
        F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"),
        "accuracy",
    )


def kfold_accuracy(spark: SparkSession, base_dir: str, folds: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """k-fold cross-validated accuracy; the fold is the split bucket mod k.

    Each row trains the trees of every fold but its own. All k trees grow
    together in the same Spark jobs, grouped by held-out fold, with rows
    stored once rather than k - 1 times.
    """
    valid = valid_labelled_records(spark, base_dir).withColumn("fold", (split_bucket("record_id", seed) % folds).cast("int"))
    rows = valid.select("label", "fold", *RECORD_FEATURES.columns)
    ts = prepare_overlapping_training(rows, RECORD_FEATURES, {k: F.col("fold") != k for k in range(folds)}, group="held_out")
    try:
        trees = train(ts)
    finally:
        ts.release()
    test = rows.withColumn("held_out", F.col("fold"))
    scored = predict_grouped(test, trees, ["held_out"], RECORD_FEATURES)
    acc = scored.groupBy("fold").agg(*accuracy_columns())
    all_folds = spark.createDataFrame([(k,) for k in range(folds)], "fold int")
    return all_folds.join(acc, "fold", "left").select(
        "fold", F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"), "accuracy"
    )


def per_site_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """One default tree per site (exact site code), all sites trained together."""
    train_rows, _ = split_records(spark, base_dir)
    ts = prepare_training(train_rows, RECORD_FEATURES, by=["site_code"])
    try:
        trees = train(ts)
    finally:
        ts.release()
    return tree_frame(spark, trees, ["site_code"], T.StructType([T.StructField("site_code", T.StringType())]))


def lineitem_returnflag_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-3 row-counting tree predicting returned line items; holdout accuracy."""
    rows = lineitem_rows(spark, base_dir)
    flagged = rows.withColumn("is_train", split_bucket(["l_orderkey", "l_linenumber"], 42) < F.lit(TRAIN_BUCKETS))
    tree = fit_tree(flagged.where("is_train"), LINEITEM_FEATURES, counting="rows")
    test = flagged.where(~F.col("is_train")).select("label", *LINEITEM_FEATURES.columns)
    return accuracy(predict(test, tree, LINEITEM_FEATURES))
