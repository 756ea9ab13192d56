"""Split statistics: thresholds, class counts, side counts, entropy and gain.

The statistics of a candidate split are its 2x2 table of side against
class. Two counting modes are supported:

* ``"distinct"`` counts distinct ``(value, label)`` pairs on each side, so
  repeated measurements count once. Parent entropy still counts rows, so a
  gain can be negative. This is the legacy rule set and the default.
* ``"rows"`` counts rows, the textbook rule.

Scale notes. Thresholds and row counts are computed with one wide
aggregate (``min``/``max``/``sum`` over the feature columns), so the data is
never exploded for them. Distinct counting needs the long form: rows are
exploded to ``(feature, value, label)``, merged to one row per value with
its rows of each class by a partial (map-side) hash aggregate, which also
absorbs hot values, and then counted per feature in a second, tiny aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entree.functions.entropy import binary_entropy, child_entropy, information_gain_expr
from entree.operators.features import Features, balanced, resolve_features

COUNTING_MODES = ("distinct", "rows")
COUNT_COLUMNS = ["left_pos", "left_neg", "right_pos", "right_neg"]

# Most thresholds, over all groups and features, that are sent to every executor (2.4 MB).
MAX_BROADCAST_THRESHOLDS = 300000


def _check_counting(counting: str) -> None:
    if counting not in COUNTING_MODES:
        raise ValueError(f"counting must be one of {COUNTING_MODES}, not {counting!r}")


# ---------------------------------------------------------------- thresholds


def threshold_table(df: DataFrame, features, by: Sequence[str] = (), n_features: int | None = None) -> DataFrame:
    """One row per group: ``*by, n, min_values, max_values, thresholds`` (arrays by feature)."""
    feats = resolve_features(df, features, n_features)
    values = feats.values()
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.min(v).alias(f"__min{i}") for i, v in enumerate(values)]
    aggs += [F.max(v).alias(f"__max{i}") for i, v in enumerate(values)]
    grouped = df.groupBy(*by).agg(*aggs)
    mins = F.array(*[F.col(f"__min{i}") for i in range(feats.size)])
    maxs = F.array(*[F.col(f"__max{i}") for i in range(feats.size)])
    mids = F.array(*[(F.col(f"__min{i}") + F.col(f"__max{i}")) / 2 for i in range(feats.size)])
    return grouped.select(*by, "n", mins.alias("min_values"), maxs.alias("max_values"), mids.alias("thresholds"))


def joinable_thresholds(thresholds: DataFrame, by: Sequence[str], n_features: int) -> DataFrame:
    """``*by, thresholds`` of a :func:`threshold_table`, broadcast to the rows if the groups are few.

    The planner can't foresee how few groups an aggregate gives, and would shuffle all rows by group to join them. So
    the groups are read first, up to a fixed number. Beyond it the table stays distributed.
    """
    thresholds = thresholds.select(*by, "thresholds")
    most = MAX_BROADCAST_THRESHOLDS // max(n_features, 1)
    # As an Arrow table, the groups come back as a local table; a list of rows would start Python on the executors.
    groups = thresholds.limit(most + 1).toArrow()
    if groups.num_rows > most:
        return thresholds
    return F.broadcast(thresholds.sparkSession.createDataFrame(groups, thresholds.schema))


def midrange_thresholds(df: DataFrame, features, by: Sequence[str] = (), n_features: int | None = None) -> DataFrame:
    """Per feature (and group): ``min_value``, ``max_value`` and ``threshold = (min + max) / 2``.

    One pass over the data with a wide aggregate; the small result is then
    unpivoted to one row per feature.
    """
    wide = threshold_table(df, features, by, n_features).where(F.col("n") > 0)
    zipped = F.arrays_zip(F.col("min_values"), F.col("max_values"), F.col("thresholds"))
    return wide.select(*by, F.posexplode(zipped).alias("feature_idx", "t")).select(
        *by,
        F.col("feature_idx").cast("int"),
        F.col("t.min_values").alias("min_value"),
        F.col("t.max_values").alias("max_value"),
        F.col("t.thresholds").alias("threshold"),
    )


def collect_thresholds(df: DataFrame, features, n_features: int | None = None) -> list[float]:
    """Ungrouped thresholds as a Python list, one per feature.

    The result has exactly one value per feature, so its size is fixed by
    the schema, not by the data. Raises ``ValueError`` on empty input.
    """
    row = threshold_table(df, features, (), n_features).first()
    if row is None or row["n"] == 0:
        raise ValueError("no rows to compute thresholds from")
    return [float(t) for t in row["thresholds"]]


# --------------------------------------------------------------- observations


def with_observations(
    df: DataFrame,
    features,
    thresholds,
    by: Sequence[str] = (),
    label: str = "label",
    n_features: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project to ``*by, *keep, label, obs_values, obs_rights``, two arrays by feature.

    ``obs_rights[f]`` is true when the value is above the feature's threshold.
    Two flat arrays take a third of the room of one array of structs.
    ``thresholds`` is a list (same for every row), the name of an
    ``array<double>`` column of ``df``, or a per-group table from
    :func:`threshold_table`, joined on ``by``.
    """
    feats = resolve_features(df, features, n_features)
    if isinstance(thresholds, DataFrame):
        rows = df.join(thresholds.select(*by, F.col("thresholds").alias("__thr")), list(by))
        thr = [F.get(F.col("__thr"), i) for i in range(feats.size)]
    elif isinstance(thresholds, str):
        rows = df
        thr = [F.get(F.col(thresholds), i) for i in range(feats.size)]
    else:
        if len(thresholds) != feats.size:
            raise ValueError(f"expected {feats.size} thresholds, got {len(thresholds)}")
        rows = df
        thr = [F.lit(float(t)) for t in thresholds]
    rights = F.array(*[v > t for v, t in zip(feats.values(), thr)])
    return rows.select(
        *by, *keep, F.col(label).cast("int").alias("label"), feats.as_array().alias("obs_values"), rights.alias("obs_rights")
    )


def _value_counts(obs_rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows of each class per distinct value: ``*by, feature_idx, right, value, pos, neg``."""
    exploded = obs_rows.select(*by, "label", "obs_rights", F.posexplode("obs_values").alias("feature_idx", "value"))
    sided = exploded.select(*by, "label", "feature_idx", F.get("obs_rights", F.col("feature_idx")).alias("right"), "value")
    return sided.groupBy(*by, "feature_idx", "right", "value").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def side_statistics(obs_rows: DataFrame, n_features: int, by: Sequence[str] = (), counting: str = "distinct") -> DataFrame:
    """Per group and feature: the four side counts and the parent's row counts.

    Input: the rows built by :func:`with_observations`.
    Output: ``*by, feature_idx, left_pos, left_neg, right_pos, right_neg,
    parent_pos, parent_neg``; ``counting`` chooses what the four counts count.
    """
    _check_counting(counting)
    by = list(by)
    if counting == "rows":
        # No explode: one wide aggregate per (group, label), then a small unpivot.
        rights = [F.sum(F.get(F.col("obs_rights"), i).cast("long")).alias(f"__r{i}") for i in range(n_features)]
        per_label = obs_rows.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("__n"), *rights)
        long = per_label.select(
            *by,
            "label",
            "__n",
            F.posexplode(F.array(*[F.col(f"__r{i}") for i in range(n_features)])).alias("feature_idx", "__right"),
        )
        pos = F.col("label") == 1
        neg = F.col("label") == 0
        left = F.col("__n") - F.col("__right")
        out = long.groupBy(*by, "feature_idx").agg(
            F.sum(F.when(pos, left).otherwise(0)).alias("left_pos"),
            F.sum(F.when(neg, left).otherwise(0)).alias("left_neg"),
            F.sum(F.when(pos, F.col("__right")).otherwise(0)).alias("right_pos"),
            F.sum(F.when(neg, F.col("__right")).otherwise(0)).alias("right_neg"),
        )
        out = out.withColumn("parent_pos", F.col("left_pos") + F.col("right_pos")).withColumn(
            "parent_neg", F.col("left_neg") + F.col("right_neg")
        )
    else:
        right, pos, neg = F.col("right"), F.col("pos") > 0, F.col("neg") > 0
        out = _value_counts(obs_rows, by).groupBy(*by, "feature_idx").agg(
            F.count_if(~right & pos).alias("left_pos"),
            F.count_if(~right & neg).alias("left_neg"),
            F.count_if(right & pos).alias("right_pos"),
            F.count_if(right & neg).alias("right_neg"),
            F.sum("pos").alias("parent_pos"),
            F.sum("neg").alias("parent_neg"),
        )
    return out.select(
        *by,
        F.col("feature_idx").cast("int"),
        *[F.col(c).cast("long") for c in COUNT_COLUMNS],
        F.col("parent_pos").cast("long"),
        F.col("parent_neg").cast("long"),
    )


def side_statistics_both(obs_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Side counts in both counting modes from one explode and one de-duplication.

    Output: ``*by, feature_idx, counting, left_pos, left_neg, right_pos,
    right_neg, parent_pos, parent_neg``.
    """
    by = list(by)
    right = F.col("right")
    cells = {"left_pos": (~right, "pos"), "left_neg": (~right, "neg"), "right_pos": (right, "pos"), "right_neg": (right, "neg")}
    aggs = [F.count_if(side & (F.col(n) > 0)).alias(f"d_{k}") for k, (side, n) in cells.items()]
    aggs += [F.sum(F.when(side, F.col(n)).otherwise(0)).alias(f"r_{k}") for k, (side, n) in cells.items()]
    wide = _value_counts(obs_rows, by).groupBy(*by, "feature_idx").agg(*aggs)
    modes = F.array(
        F.struct(F.lit("distinct").alias("counting"), *[F.col(f"d_{k}").alias(k) for k in cells]),
        F.struct(F.lit("rows").alias("counting"), *[F.col(f"r_{k}").alias(k) for k in cells]),
    )
    return wide.select(
        *by,
        F.col("feature_idx").cast("int"),
        F.inline(modes),
        (F.col("r_left_pos") + F.col("r_right_pos")).cast("long").alias("parent_pos"),
        (F.col("r_left_neg") + F.col("r_right_neg")).cast("long").alias("parent_neg"),
    ).select(
        *by,
        "feature_idx",
        "counting",
        *[F.col(c).cast("long") for c in COUNT_COLUMNS],
        "parent_pos",
        "parent_neg",
    )


# ------------------------------------------------------------ public operators


def class_counts(df: DataFrame, by: Sequence[str] = (), label: str = "label") -> DataFrame:
    """Rows per class: ``*by, label, n``. Classes with no rows give no row."""
    return df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))


def class_entropy(df: DataFrame, by: Sequence[str] = (), label: str = "label") -> DataFrame:
    """Binary entropy of the class in bits: ``*by, pos, neg, entropy`` (pure input gives 0)."""
    counts = df.groupBy(*by).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )
    return counts.select(*by, "pos", "neg", binary_entropy("pos", "neg").alias("entropy"))


def value_label_counts(long: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Frequency ``n`` of each distinct ``(feature_idx, value, label)``.

    Values are compared as doubles: Spark normalises ``-0.0`` to ``0.0`` in
    grouping keys, so they form one value.
    """
    return long.groupBy(*by, "feature_idx", "value", "label").agg(F.count(F.lit(1)).alias("n"))


def split_counts(
    df: DataFrame,
    features,
    thresholds,
    by: Sequence[str] = (),
    counting: str = "distinct",
    label: str = "label",
    n_features: int | None = None,
) -> DataFrame:
    """The 2x2 side-by-class table of every feature's threshold.

    ``counting`` is ``"distinct"``, ``"rows"`` or ``"both"`` (which adds a
    ``counting`` column and computes both from one pass). Output also
    carries ``parent_pos`` and ``parent_neg`` (row counts of the group).
    """
    feats = resolve_features(df, features, n_features)
    obs = balanced(with_observations(df, feats, thresholds, by, label))
    if counting == "both":
        return side_statistics_both(obs, by)
    return side_statistics(obs, feats.size, by, counting)


def split_entropy(counts: DataFrame) -> DataFrame:
    """Add ``left_entropy``, ``right_entropy`` and their size-weighted mean ``child_entropy``."""
    return counts.select(
        "*",
        binary_entropy("left_pos", "left_neg").alias("left_entropy"),
        binary_entropy("right_pos", "right_neg").alias("right_entropy"),
        child_entropy("left_pos", "left_neg", "right_pos", "right_neg").alias("child_entropy"),
    )


def information_gain(counts: DataFrame) -> DataFrame:
    """Add ``parent_entropy``, ``child_entropy`` and ``gain`` to side counts.

    ``parent_entropy`` comes from the parent's row counts; ``gain`` is
    ``parent_entropy - child_entropy``, or 1.0 when ``child_entropy`` is 0.
    """
    child = child_entropy("left_pos", "left_neg", "right_pos", "right_neg")
    parent = binary_entropy("parent_pos", "parent_neg")
    with_entropy = counts.select("*", parent.alias("parent_entropy"), child.alias("child_entropy"))
    return with_entropy.select("*", information_gain_expr("parent_entropy", "child_entropy").alias("gain"))


def candidate_order() -> Column:
    """Ordering key of split candidates: gain rounded to 12 places, then the
    feature index compared as text (so 9 beats 29 and 2 beats 10)."""
    return F.struct(F.round(F.col("gain"), 12).alias("g"), F.col("feature_idx").cast("string").alias("f"))


def best_split(gains: DataFrame, by: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """The best candidate per group (one row overall without ``by``).

    Uses ``max_by`` on :func:`candidate_order`, a partial aggregate, so no
    group's candidates are ever gathered in one place.
    """
    columns = list(columns or [c for c in gains.columns if c not in by])
    best = gains.groupBy(*by).agg(F.max_by(F.struct(*columns), candidate_order()).alias("__best"))
    return best.select(*by, *[F.col("__best").getField(c).alias(c) for c in columns])


def rank_candidates(gains: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` (1 = best) within each group, in :func:`candidate_order`."""
    order = [F.round(F.col("gain"), 12).desc(), F.col("feature_idx").cast("string").desc()]
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return gains.withColumn("rank", F.row_number().over(w))


def majority_label(pos, neg) -> Column:
    """1 only when positives outnumber negatives; ties and empty sides give 0."""
    p = F.col(pos) if isinstance(pos, str) else pos
    n = F.col(neg) if isinstance(neg, str) else neg
    return F.when(p > n, F.lit(1)).otherwise(F.lit(0))


def leaf_labels(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Majority class on each side of each split: ``*by, feature_idx, left_label, right_label``."""
    return counts.select(
        *by,
        "feature_idx",
        majority_label("left_pos", "left_neg").alias("left_label"),
        majority_label("right_pos", "right_neg").alias("right_label"),
    )


def root_candidates(
    df: DataFrame,
    features,
    by: Sequence[str] = (),
    counting: str = "distinct",
    label: str = "label",
    n_features: int | None = None,
) -> DataFrame:
    """Every feature's midrange split with counts, entropies, gain and threshold.

    Thresholds come from the same rows (per group when ``by`` is given).
    """
    feats = resolve_features(df, features, n_features)
    if by:
        thresholds = joinable_thresholds(threshold_table(df, feats, by), by, feats.size)
    else:
        thresholds = collect_thresholds(df, feats)
    counts = split_counts(df, feats, thresholds, by, counting, label)
    gains = information_gain(counts)
    if by:
        thr_long = thresholds.select(*by, F.posexplode("thresholds").alias("feature_idx", "threshold"))
        gains = gains.join(thr_long.withColumn("feature_idx", F.col("feature_idx").cast("int")), [*by, "feature_idx"])
    else:
        gains = gains.withColumn("threshold", F.get(F.array(*[F.lit(t) for t in thresholds]), F.col("feature_idx")))
    return gains


def features_names_column(feats: Features) -> Column:
    """The feature's name by ``feature_idx``, from a literal list."""
    return F.get(F.array(*[F.lit(n) for n in feats.names()]), F.col("feature_idx"))
