"""Binary entropy decision trees: the model, routing expressions and the trainer.

The model
---------
A :class:`Tree` is an immutable node table. Node 1 is the root and node
``n`` has children ``2n`` (taken when ``value <= threshold``) and ``2n + 1``.
Split nodes carry ``feature_idx``, ``threshold`` and ``gain``; leaves carry
``prediction``.

Routing
-------
A tree compiles to one nested ``CASE WHEN`` column expression, so scoring is
a single projection inside whole-stage code generation: no join, no shuffle
and no Python. A row whose path needs a missing (null or NaN) value, or
reaches a node the table lacks, gets a null leaf.

Training
--------
Thresholds are fixed once per tree: the midrange of each feature over the
training rows. A node's statistics depend only on its own rows, so one
Spark job computes the candidates of every node whose path is already
decided ("the frontier"), for every group at once. The driver receives only
those per-node, per-feature summaries (never input rows), picks the winners
in preorder, and the next job routes rows with the grown tree.

With ``reuse="tree"`` a feature may be used once in the whole tree, and the
choice at a node depends on every node before it in preorder. The right
subtree doesn't wait for the left one, though: its nodes are guessed, and
counted again if the left one takes their feature. So a depth-3 tree takes 3
or 4 jobs. With ``reuse="path"`` only ancestors' features are excluded and
each level takes one job.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entree.operators.features import Features, balanced, resolve_features
from entree.operators.shared_rows import Cuts, group_bits, groups_of_row, node_statistics
from entree.operators.stats import COUNT_COLUMNS, _check_counting, threshold_table

REUSE_MODES = ("tree", "path")

NODE_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.LongType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("feature_idx", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("gain", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
    ]
)
LEAF_TYPE = T.StructType([T.StructField("node_id", T.LongType()), T.StructField("prediction", T.IntegerType())])

# Largest node count compiled into one routing expression per query.
MAX_EXPRESSION_NODES = 50000
# Largest per-group table (one row per group) sent to every executor.
MAX_BROADCAST_GROUPS = 100000
# Shared training rows from which a table's own partitions are kept.
LARGE_ROWS = 500000


def node_depth(node_id: int) -> int:
    """Depth of a node id, the root being 1."""
    return int(node_id).bit_length()


@dataclass(frozen=True)
class Node:
    node_id: int
    depth: int
    feature_idx: int | None = None
    threshold: float | None = None
    gain: float | None = None
    prediction: int | None = None

    @property
    def is_split(self) -> bool:
        return self.feature_idx is not None


@dataclass(frozen=True)
class Tree:
    """An immutable binary decision tree."""

    nodes: tuple[Node, ...]
    thresholds: tuple[float, ...] = ()
    _index: dict = field(default=None, compare=False, repr=False)

    def __post_init__(self):
        object.__setattr__(self, "_index", {n.node_id: n for n in self.nodes})

    # -- structure ---------------------------------------------------------

    def node(self, node_id: int) -> Node | None:
        return self._index.get(node_id)

    def splits(self) -> list[Node]:
        return [n for n in self.nodes if n.is_split]

    def leaves(self) -> list[Node]:
        return [n for n in self.nodes if not n.is_split]

    def features_in_preorder(self) -> list[int]:
        out: list[int] = []

        def walk(n: int) -> None:
            node = self.node(n)
            if node is None or not node.is_split:
                return
            out.append(node.feature_idx)
            walk(2 * n)
            walk(2 * n + 1)

        walk(1)
        return out

    def rows(self) -> list[tuple]:
        return [
            (n.node_id, n.depth, n.feature_idx, n.threshold, n.gain, n.prediction)
            for n in sorted(self.nodes, key=lambda n: n.node_id)
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The node table: ``node_id, depth, feature_idx, threshold, gain, prediction``."""
        return spark.createDataFrame(self.rows(), NODE_SCHEMA)

    def rule(self, node_id: int, fmt: str = "{feature} {op} {threshold}", sep: str = " AND ", number: Callable = float) -> str:
        """The conditions leading from the root to a node, in root-to-node order; ``number`` prepares thresholds for ``fmt``."""
        parts = []
        path = []
        n = node_id
        while n > 1:
            path.append(n)
            n //= 2
        for child in reversed(path):
            parent = self.node(child // 2)
            op = "<=" if child % 2 == 0 else ">"
            parts.append(fmt.format(feature=parent.feature_idx, op=op, threshold=number(parent.threshold)))
        return sep.join(parts)

    @staticmethod
    def from_rows(rows: Sequence, thresholds: Sequence[float] = ()) -> "Tree":
        """Build from ``(node_id, depth, feature_idx, threshold, gain, prediction)`` rows or Row objects."""
        nodes = []
        for r in rows:
            if hasattr(r, "asDict"):
                r = r.asDict()
                vals = (r["node_id"], r["depth"], r.get("feature_idx"), r.get("threshold"), r.get("gain"), r.get("prediction"))
            else:
                vals = tuple(r)
            node_id, depth, f, t, g, p = vals
            nodes.append(
                Node(
                    int(node_id),
                    int(depth) if depth is not None else node_depth(int(node_id)),
                    None if f is None else int(f),
                    None if t is None else float(t),
                    None if g is None else float(g),
                    None if p is None else int(p),
                )
            )
        return Tree(tuple(sorted(nodes, key=lambda n: n.node_id)), tuple(thresholds))

    # -- routing -----------------------------------------------------------

    def leaf_expression(self, value_of: Callable[[int], Column], guard_missing: bool = True) -> Column:
        """``struct(node_id, prediction)`` of the leaf each row reaches, or null.

        ``value_of(f)`` gives feature f as a double column. Equality goes
        left; ``+inf`` goes right and ``-inf`` left; a null or NaN value on
        the path (when ``guard_missing``) or a missing node gives null.
        """
        null_leaf = F.lit(None).cast(LEAF_TYPE)

        def build(n: int) -> Column:
            node = self.node(n)
            if node is None:
                return null_leaf
            if not node.is_split:
                pred = F.lit(node.prediction).cast("int")
                return F.struct(F.lit(n).cast("long").alias("node_id"), pred.alias("prediction"))
            v = value_of(node.feature_idx)
            expr = F.when(v <= F.lit(float(node.threshold)), build(2 * n)).otherwise(build(2 * n + 1))
            if guard_missing:
                expr = F.when(v.isNull() | F.isnan(v), null_leaf).otherwise(expr)
            return expr

        return build(1)


def validate_tree(tree: Tree, n_features: int | None = None) -> list[str]:
    """Problems that make a node table unusable as a tree (empty when well-formed)."""
    problems = []
    if tree.node(1) is None:
        problems.append("no root node")
    for n in tree.nodes:
        if n.depth != node_depth(n.node_id):
            problems.append(f"node {n.node_id}: depth {n.depth} does not match its position")
        if n.node_id > 1:
            parent = tree.node(n.node_id // 2)
            if parent is None or not parent.is_split:
                problems.append(f"node {n.node_id}: parent is missing or a leaf")
        if n.is_split:
            if n.threshold is None or n.threshold != n.threshold:
                problems.append(f"node {n.node_id}: split without a threshold")
            if n.feature_idx < 0 or (n_features is not None and n.feature_idx >= n_features):
                problems.append(f"node {n.node_id}: feature {n.feature_idx} out of range")
        elif n.prediction not in (0, 1):
            problems.append(f"node {n.node_id}: leaf without a 0/1 prediction")
    return problems


def check_expression_size(trees: Mapping) -> None:
    total = sum(len(t.nodes) for t in trees.values())
    if total > MAX_EXPRESSION_NODES:
        raise ValueError(
            f"{total} tree nodes exceed the {MAX_EXPRESSION_NODES} compiled into one scoring expression"
        )


def group_condition(by: Sequence[str], key: tuple) -> Column:
    cond = F.lit(True)
    for c, v in zip(by, key):
        cond = cond & F.col(c).eqNullSafe(F.lit(v))
    return cond


def grouped_leaf_expression(
    trees: Mapping[tuple, Tree], by: Sequence[str], value_of: Callable[[int], Column], guard_missing: bool = True
) -> Column:
    """Leaf struct per row, each row routed by the tree of its own group."""
    check_expression_size(trees)
    if not by:
        return trees[()].leaf_expression(value_of, guard_missing)
    expr = None
    for key, tree in trees.items():
        branch = tree.leaf_expression(value_of, guard_missing)
        cond = group_condition(by, key)
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr if expr is not None else F.lit(None).cast(LEAF_TYPE)


def predict(df: DataFrame, tree: Tree, features, n_features: int | None = None) -> DataFrame:
    """Add ``node_id`` and ``prediction`` of the leaf each row reaches. No label needed, no shuffle."""
    feats = resolve_features(df, features, n_features)
    leaf = tree.leaf_expression(feats.value)
    return df.withColumn("__leaf", leaf).select(
        *df.columns, F.col("__leaf.node_id").alias("node_id"), F.col("__leaf.prediction").alias("prediction")
    )


def predict_grouped(df: DataFrame, trees: Mapping[tuple, Tree], by: Sequence[str], features, n_features: int | None = None) -> DataFrame:
    """Like :func:`predict`, each row scored by the tree of its group (null if its group has none)."""
    feats = resolve_features(df, features, n_features)
    leaf = grouped_leaf_expression(trees, by, feats.value)
    return df.withColumn("__leaf", leaf).select(
        *df.columns, F.col("__leaf.node_id").alias("node_id"), F.col("__leaf.prediction").alias("prediction")
    )


# --------------------------------------------------------------------- trainer


@dataclass(frozen=True)
class _Candidate:
    feature_idx: int
    left_pos: int
    left_neg: int
    right_pos: int
    right_neg: int
    gain: float
    gain_key: float


@dataclass
class _GroupState:
    thresholds: tuple[float, ...]
    usable: set[int] | None = None  # features that may split; all if None
    stats: dict = field(default_factory=dict)  # path (set of (feature, right)) -> {feature_idx: _Candidate}


def entropy(pos: int, neg: int) -> float:
    """Binary entropy in bits of two class counts; 0 when either is 0."""
    if pos <= 0 or neg <= 0:
        return 0.0
    total = pos + neg
    a, b = pos / total, neg / total
    return -(a * math.log2(a) + b * math.log2(b))


def split_gain(left_pos: int, left_neg: int, right_pos: int, right_neg: int, parent_pos: int, parent_neg: int) -> float:
    """Gain of one candidate, the same rule as :func:`entree.operators.stats.information_gain`."""
    left, right = left_pos + left_neg, right_pos + right_neg
    total = left + right
    child = 0.0 if total == 0 else left / total * entropy(left_pos, left_neg) + right / total * entropy(right_pos, right_neg)
    return 1.0 if child == 0 else entropy(parent_pos, parent_neg) - child


def round_half_up(value: float, places: int) -> float:
    """Round like Spark's ``round`` on doubles: the shortest decimal text, half up."""
    return float(Decimal(repr(value)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _candidate(feature_idx: int, left_pos: int, left_neg: int, right_pos: int, right_neg: int, parent_pos: int, parent_neg: int) -> _Candidate:
    gain = split_gain(left_pos, left_neg, right_pos, right_neg, parent_pos, parent_neg)
    return _Candidate(feature_idx, left_pos, left_neg, right_pos, right_neg, gain, round_half_up(gain, 12))


def _majority(pos: int, neg: int) -> int:
    return 1 if pos > neg else 0


def _decide(state: _GroupState, max_depth: int, reuse: str) -> tuple[dict[int, Node], dict[int, frozenset]]:
    """Replay preorder decisions from the statistics gathered so far.

    Returns the nodes decided and the frontier: the paths of the nodes whose statistics are missing. Nodes after a
    missing one in preorder are decided as if its subtree used no feature. They are decided again once it is known,
    so the tree is final when the frontier is empty. Statistics belong to paths, so right guesses save a pass.
    """
    nodes: dict[int, Node] = {}
    frontier: dict[int, frozenset] = {}
    used: set[int] = set()

    def visit(n: int, path: frozenset, side_counts: tuple[int, int] | None) -> None:
        depth = node_depth(n)
        cands = state.stats.get(path) if depth <= max_depth else {}
        if cands is None:
            frontier[n] = path
            return
        excluded = used if reuse == "tree" else {f for f, _ in path}
        avail = [c for f, c in cands.items() if f not in excluded and (state.usable is None or f in state.usable)]
        if not avail:
            if n == 1:
                raise ValueError("no features to split on" if cands else "empty training input")
            nodes[n] = Node(n, depth, prediction=_majority(*side_counts))
            return
        best = max(avail, key=lambda c: (c.gain_key, str(c.feature_idx)))
        nodes[n] = Node(n, depth, best.feature_idx, state.thresholds[best.feature_idx], best.gain)
        used.add(best.feature_idx)
        visit(2 * n, path | {(best.feature_idx, False)}, (best.left_pos, best.left_neg))
        visit(2 * n + 1, path | {(best.feature_idx, True)}, (best.right_pos, best.right_neg))

    visit(1, frozenset(), None)
    return nodes, frontier


def _int_array(values: Sequence) -> str:
    text = ",".join("true" if v is True else "false" if v is False else str(v) for v in values)
    kind = "BOOLEAN" if values and isinstance(values[0], bool) else "INT"
    return f"CAST(split('{text}', ',') AS ARRAY<{kind}>)"


def _pass_sql(
    view: str,
    keys: Sequence[tuple],
    partial: Mapping[tuple, dict[int, Node]],
    frontiers: Mapping[tuple, Mapping[int, frozenset]],
    max_depth: int,
    n_features: int,
    counting: str,
) -> str:
    """One training pass as SQL over the persisted observations.

    Routes rows with the partial trees held in constant arrays, keeps rows
    on the frontier, and returns ``__gidx, node_id, feature_idx``, the four side counts and the
    parent's row counts.
    """
    stride = 2 ** (max_depth + 1)
    feature_at = [-1] * (len(keys) * stride)
    on_frontier = [False] * (len(keys) * stride)
    for g, key in enumerate(keys):
        for n, node in partial[key].items():
            if node.is_split:
                feature_at[g * stride + n] = node.feature_idx
        for n in frontiers[key]:
            on_frontier[g * stride + n] = True
    feat = _int_array(feature_at)
    front = _int_array(on_frontier)
    slot = f"CAST(__gidx * {stride} + node AS INT)"
    route = (
        f"aggregate(array_repeat(0, {max_depth}), CAST(1 AS BIGINT), (node, step) -> "
        f"CASE WHEN get({feat}, {slot}) >= 0 "
        f"THEN node * 2 + CAST(get(obs, get({feat}, {slot})).`right` AS BIGINT) ELSE node END)"
    )
    head = f"""
WITH routed AS (SELECT __gidx, label, obs, {route} AS node_id FROM {view}),
kept AS (SELECT * FROM routed WHERE get({front}, CAST(__gidx * {stride} + node_id AS INT)))
"""
    if counting == "rows":
        rights = ", ".join(f"sum(CAST(get(obs, {i}).`right` AS BIGINT)) AS r{i}" for i in range(n_features))
        r_list = ", ".join(f"r{i}" for i in range(n_features))
        return head + f""",
per_label AS (SELECT __gidx, node_id, label, count(*) AS n, {rights} FROM kept GROUP BY __gidx, node_id, label),
long AS (SELECT __gidx, node_id, label, n, t.pos AS feature_idx, t.r AS r
         FROM per_label LATERAL VIEW posexplode(array({r_list})) t AS pos, r)
SELECT __gidx, node_id, CAST(feature_idx AS INT) AS feature_idx,
  sum(CASE WHEN label = 1 THEN n - r ELSE 0 END) AS left_pos,
  sum(CASE WHEN label = 0 THEN n - r ELSE 0 END) AS left_neg,
  sum(CASE WHEN label = 1 THEN r ELSE 0 END) AS right_pos,
  sum(CASE WHEN label = 0 THEN r ELSE 0 END) AS right_neg,
  sum(CASE WHEN label = 1 THEN n ELSE 0 END) AS parent_pos,
  sum(CASE WHEN label = 0 THEN n ELSE 0 END) AS parent_neg
FROM long GROUP BY __gidx, node_id, feature_idx
"""
    return head + """,
cells AS (SELECT __gidx, node_id, label, t.pos AS feature_idx, t.o.value AS value, t.o.`right` AS is_right
          FROM kept LATERAL VIEW posexplode(obs) t AS pos, o),
pairs AS (SELECT __gidx, node_id, feature_idx, is_right, label, value, count(*) AS n
          FROM cells GROUP BY __gidx, node_id, feature_idx, is_right, label, value)
SELECT __gidx, node_id, CAST(feature_idx AS INT) AS feature_idx,
  count_if(NOT is_right AND label = 1) AS left_pos,
  count_if(NOT is_right AND label = 0) AS left_neg,
  count_if(is_right AND label = 1) AS right_pos,
  count_if(is_right AND label = 0) AS right_neg,
  sum(CASE WHEN label = 1 THEN n ELSE 0 END) AS parent_pos,
  sum(CASE WHEN label = 0 THEN n ELSE 0 END) AS parent_neg
FROM pairs GROUP BY __gidx, node_id, feature_idx
"""


@dataclass
class TrainingSet:
    """Persisted training observations ``__gidx, label, obs`` with per-group thresholds.

    ``__gidx`` indexes ``keys`` (the groups); ``obs[f]`` is
    ``struct(value, right)`` for feature ``f``. Groups that share rows have
    ``cuts`` and are stored as :mod:`entree.operators.shared_rows` reads them.
    ``known`` keeps the statistics of all nodes seen, for trees trained later.
    """

    obs: DataFrame
    features: Features
    by: tuple[str, ...]
    thresholds: dict  # group key -> tuple of thresholds
    keys: list = field(default_factory=list)
    cuts: Cuts | None = None
    known: dict = field(default_factory=dict)  # (counting, group key) -> {path: candidates}
    sizes: dict = field(default_factory=dict)  # group key -> training rows, for groups that share rows
    _thr: Column | None = field(default=None, repr=False)
    _view: str | None = field(default=None, repr=False)

    def stored_features(self) -> Features:
        """Where ``obs`` holds the feature values, for operators that read the training rows again."""
        return Features(array="obs.value", size=self.features.size)

    def release(self) -> None:
        if self._view:
            self.obs.sparkSession.catalog.dropTempView(self._view)
        self.obs.unpersist()

    def view_name(self) -> str:
        """A temporary view of the persisted observations, for SQL passes."""
        if not self._view:
            self._view = f"entree_training_{uuid.uuid4().hex}"
            self.obs.createOrReplaceTempView(self._view)
        return self._view

    def threshold_array(self) -> Column:
        """All groups' thresholds as one constant array, indexed ``gidx * n_features + f``."""
        if self._thr is None:
            flat = [t for k in self.keys for t in self.thresholds[k]]
            self._thr = F.split(F.lit(",".join(repr(float(t)) for t in flat)), ",").cast("array<double>")
        return self._thr

    def goes_right(self, f: Column) -> Column:
        """True when the row's value of feature ``f`` is above its group's threshold."""
        thr = self.threshold_array()
        return F.get(F.col("__x"), f) > F.get(thr, F.col("__gidx") * self.features.size + f)

    def observations(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``__gidx, *keep, label, obs`` with ``obs[f] = struct(value, right)``."""
        obs = F.array(
            *[
                F.struct(F.get(F.col("__x"), i).alias("value"), self.goes_right(F.lit(i)).alias("right"))
                for i in range(self.features.size)
            ]
        )
        return rows.select("__gidx", *keep, "label", obs.alias("obs"))


def prepare_training(
    df: DataFrame,
    features,
    by: Sequence[str] = (),
    label: str = "label",
    n_features: int | None = None,
) -> TrainingSet:
    """Persist the narrow training projection and compute thresholds from it.

    The input is scanned once: only the group columns, the label and the
    feature values (one ``array<double>``) are kept and persisted to memory
    and disk, and thresholds are one aggregate over that cached table. The
    observations with their fixed sides are then derived from it and
    persisted in its place. A lost partition is recomputed from its short
    lineage (scan, filter, project). Groups are numbered with a broadcast
    join against the collected group table, whose size is known.
    """
    feats = resolve_features(df, features, n_features)
    by = tuple(by)
    spark = df.sparkSession
    narrow = df.select(*by, F.col(label).cast("int").alias("label"), feats.as_array().alias("__x"))
    # Every pass explodes and aggregates this table, so it is worth one shuffle.
    narrow = balanced(narrow).persist(StorageLevel.MEMORY_AND_DISK)
    values = Features(array="__x", size=feats.size)
    thr_rows = threshold_table(narrow, values, by).where(F.col("n") > 0).collect()
    if not thr_rows:
        narrow.unpersist()
        raise ValueError("empty training input")
    thresholds = {tuple(r[c] for c in by): tuple(float(t) for t in r["thresholds"]) for r in thr_rows}
    keys = list(thresholds)
    if by:
        names = [f"__key{i}" for i in range(len(by))]
        schema = T.StructType(
            [T.StructField(n, f.dataType) for n, f in zip(names, narrow.select(*by).schema.fields)]
            + [T.StructField("__gidx", T.IntegerType())]
        )
        groups = spark.createDataFrame([(*k, g) for g, k in enumerate(keys)], schema)
        if len(keys) <= MAX_BROADCAST_GROUPS:
            groups = F.broadcast(groups)
        cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(by, names)]
        indexed = narrow.join(groups, cond).select("__gidx", "label", "__x")
    else:
        indexed = narrow.select(F.lit(0).alias("__gidx"), "label", "__x")
    ts = TrainingSet(indexed, feats, by, thresholds, keys)
    # The side of every value is fixed for the whole tree, so it is computed
    # once here and kept with the value; passes only read it.
    obs = ts.observations(indexed).persist(StorageLevel.MEMORY_AND_DISK)
    obs.count()
    narrow.unpersist()
    ts.obs = obs
    return ts


def prepare_overlapping_training(
    df: DataFrame,
    features,
    member_of: str | Mapping[object, Column],
    group: str = "group",
    label: str = "label",
    n_features: int | None = None,
    stored: bool = False,
) -> TrainingSet:
    """Like :func:`prepare_training` for groups that share rows.

    ``member_of`` gives the condition under which a row trains each group
    (values of one key, such as held-out folds or split seeds), or names an
    array column that lists the groups of each row. Rows are persisted once,
    not once per group, with a bit set of their groups, and every pass
    shuffles each of their values at most once. Group keys are ``(value,)``
    tuples, named ``group``. With ``stored``, ``df`` is persisted already and
    is not stored again.
    """
    feats = resolve_features(df, features, n_features)
    if isinstance(member_of, str):
        listed = df.select(F.explode(member_of).alias("key")).distinct().collect()
        member_of = {r["key"]: F.array_contains(member_of, F.lit(r["key"])) for r in listed}
    keys = [(k,) for k in member_of]
    obs = df.select(F.col(label).cast("int").alias("label"), feats.as_array().alias("__x"), *group_bits(list(member_of.values())))
    if not stored:
        obs = obs.persist(StorageLevel.MEMORY_AND_DISK)
    expanded = obs.select(F.explode(groups_of_row(len(keys))).alias("__g"), "__x").where("__g is not null") if keys else None
    thr_rows = threshold_table(expanded, Features(array="__x", size=feats.size), ["__g"]).collect() if keys else []
    if not thr_rows:
        obs.unpersist()
        raise ValueError("empty training input")
    thresholds = {keys[r["__g"]]: tuple(float(t) for t in r["thresholds"]) for r in thr_rows}
    sizes = {keys[r["__g"]]: r["n"] for r in thr_rows}
    if not stored and max(sizes.values()) < LARGE_ROWS:
        # A large table is in many partitions already; dealing it out again would write all of it to disk.
        dealt = balanced(obs).persist(StorageLevel.MEMORY_AND_DISK)
        dealt.count()
        obs.unpersist()
        obs = dealt
    cuts = Cuts([thresholds.get(k, (math.nan,) * feats.size) for k in keys])
    return TrainingSet(obs, feats, (group,), thresholds, keys, cuts, sizes=sizes)


def train_depths(ts: TrainingSet, depths: Sequence[int], counting: str = "distinct", reuse: str = "tree") -> dict[int, dict[tuple, Tree]]:
    """The trees of :func:`train` for several maximum depths, for groups that share rows.

    Each pass counts the open nodes of all depths, so there are as many passes as the slowest depth needs alone.
    """
    states = {k: _GroupState(t, None, ts.known.setdefault((counting, k), {})) for k, t in ts.thresholds.items()}
    while True:
        wanted = {(ts.keys.index(k), path): None for k, st in states.items() for d in depths for path in _decide(st, d, reuse)[1].values()}
        if not wanted:
            return {d: train(ts, d, counting, reuse) for d in depths}
        _count_shared_nodes(ts, list(wanted), counting, states)


def _count_shared_nodes(ts: TrainingSet, nodes: Sequence[tuple], counting: str, states: Mapping[tuple, _GroupState]) -> None:
    for (g, path), counts in node_statistics(ts.obs, ts.cuts, nodes, counting).items():
        states[ts.keys[g]].stats[path] = {f: _candidate(f, *c) for f, c in counts.items()}


def train(
    ts: TrainingSet,
    max_depth: int = 3,
    counting: str = "distinct",
    reuse: str = "tree",
    usable: Mapping[tuple, set[int]] | None = None,
) -> dict[tuple, Tree]:
    """Grow one tree per group of a :class:`TrainingSet`; returns ``{group key: Tree}``.

    ``usable`` limits the features that the trees of some groups may split on.
    """
    _check_counting(counting)
    if reuse not in REUSE_MODES:
        raise ValueError(f"reuse must be one of {REUSE_MODES}, not {reuse!r}")
    if max_depth < 1:
        raise ValueError("max_depth must be at least 1")
    keys = ts.keys
    states = {
        k: _GroupState(t, (usable or {}).get(k), ts.known.setdefault((counting, k), {})) for k, t in ts.thresholds.items()
    }
    while True:
        partial, frontiers = {}, {}
        for key, st in states.items():
            partial[key], frontiers[key] = _decide(st, max_depth, reuse)
        if not any(frontiers.values()):
            break
        # Only the per-node, per-feature counts come back; gains are computed
        # from them here, on a table of at most groups x nodes x features rows.
        if ts.cuts:
            nodes = [(g, path) for g, key in enumerate(keys) for path in frontiers.get(key, {}).values()]
            _count_shared_nodes(ts, nodes, counting, states)
            continue
        # One SQL statement per pass: the whole pass is planned at once.
        result = ts.obs.sparkSession.sql(
            _pass_sql(ts.view_name(), keys, partial, frontiers, max_depth, ts.features.size, counting)
        ).collect()
        for key, frontier in frontiers.items():
            states[key].stats.update({path: {} for path in frontier.values()})
        for r in result:
            key = keys[r["__gidx"]]
            own = states[key].stats[frontiers[key][r["node_id"]]]
            own[r["feature_idx"]] = _candidate(r["feature_idx"], *(r[c] for c in [*COUNT_COLUMNS, "parent_pos", "parent_neg"]))
    return {
        key: Tree(tuple(sorted(partial[key].values(), key=lambda n: n.node_id)), st.thresholds)
        for key, st in states.items()
    }


def fit_trees(
    df: DataFrame | TrainingSet,
    features,
    by: Sequence[str],
    label: str = "label",
    max_depth: int = 3,
    counting: str = "distinct",
    reuse: str = "tree",
    n_features: int | None = None,
) -> dict[tuple, Tree]:
    """One tree per group of ``by``, all groups trained together, each with its own thresholds.

    A :class:`TrainingSet` is trained on as it is, and stays stored for its owner to release.
    """
    if isinstance(df, TrainingSet):
        return train(df, max_depth, counting, reuse)
    ts = prepare_training(df, features, by, label, n_features)
    try:
        return train(ts, max_depth, counting, reuse)
    finally:
        ts.release()


def fit_tree(
    df: DataFrame | TrainingSet,
    features,
    label: str = "label",
    max_depth: int = 3,
    counting: str = "distinct",
    reuse: str = "tree",
    n_features: int | None = None,
) -> Tree:
    """Greedy top-down entropy tree over all rows of ``df``, a table or an ungrouped :class:`TrainingSet`.

    * thresholds: the midrange of each feature over ``df``, fixed for all nodes;
    * nodes are decided in preorder, left first; a node at depth 1 to
      ``max_depth`` splits on the candidate with the highest gain (gain
      rounded to 12 places, ties to the greatest feature index as text);
    * ``counting`` selects distinct ``(value, label)`` pairs or rows for side
      counts; parent entropy always counts rows;
    * ``reuse="tree"`` uses each feature once per tree, ``"path"`` once per path;
    * pure nodes still split; an empty node, or one with no feature left,
      becomes a leaf labelled from its parent's counts on its side;
    * leaves predict 1 only when positives outnumber negatives.

    Raises ``ValueError`` on empty input.
    """
    return fit_trees(df, features, (), label, max_depth, counting, reuse, n_features)[()]


def tree_frame(spark: SparkSession, trees: Mapping[tuple, Tree], by: Sequence[str], by_schema: T.StructType) -> DataFrame:
    """Node tables of many trees as one DataFrame: ``*by, node_id, depth, ...``."""
    schema = T.StructType(list(by_schema.fields) + list(NODE_SCHEMA.fields))
    rows = [(*key, *row) for key, tree in trees.items() for row in tree.rows()]
    return spark.createDataFrame(rows, schema)


__all__ = [
    "Node",
    "Tree",
    "TrainingSet",
    "fit_tree",
    "fit_trees",
    "prepare_training",
    "train",
    "predict",
    "predict_grouped",
    "validate_tree",
]
