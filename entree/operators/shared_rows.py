"""Split counts for many trees that train on the same rows.

A row is stored once, with bit sets that say which groups it trains. Each node under study then has one bit, a row
gets the set of its nodes by comparing its values with the thresholds on their paths, and equal ``(feature, value,
label)`` cells are merged by or-ing these sets. So a cell is shuffled once, however many trees its row trains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits used in each long, and so the nodes counted by one job.
WORD_BITS = 62


def _doubles(values: Sequence[str]) -> str:
    return f"CAST(split('{','.join(values)}', ',') AS ARRAY<DOUBLE>)"


class Cuts:
    """The distinct thresholds of each feature over all groups, in ascending order (NaN last)."""

    def __init__(self, thresholds: Sequence[Sequence[float]]):
        self.by_feature: list[list[str]] = []
        for own in zip(*thresholds):
            distinct = {repr(float(t)): float(t) for t in own}
            self.by_feature.append(sorted(distinct, key=lambda text: (distinct[text] != distinct[text], distinct[text])))
        self.positions = [[cuts.index(repr(float(t))) for cuts, t in zip(self.by_feature, own)] for own in thresholds]
        self.depth = max(map(len, self.by_feature), default=0)

    def row_bits(self, nodes: Sequence[tuple] | None = None) -> list:
        """Columns ``__above<i>_<w>``: bit ``f`` of the words of ``i`` is set when feature ``f`` is above its ``i``-th threshold.

        With ``nodes``, only the bits that the paths of these ``(group, path)`` need.
        """
        needed = None if nodes is None else {(f, self.positions[group][f]) for group, path in nodes for f, _ in path}
        words: dict[str, list[str]] = {}
        for f, cuts in enumerate(self.by_feature):
            for i, cut in enumerate(cuts):
                if needed is not None and (f, i) not in needed:
                    continue
                above = f"CASE WHEN get(__x, {f}) > CAST('{cut}' AS DOUBLE) THEN {1 << f % WORD_BITS}L ELSE 0L END"
                words.setdefault(f"__above{i}_{f // WORD_BITS}", []).append(above)
        return [F.expr(" | ".join(bits)).alias(name) for name, bits in words.items()]

    def n_below(self) -> str:
        """How many thresholds of feature ``feature_idx`` are below ``value``; null for a missing value."""
        steps = []
        for i in range(self.depth):
            # NaN is above every number, so nothing counts where a feature has fewer thresholds.
            cuts = [cuts[i] if i < len(cuts) else "NaN" for cuts in self.by_feature]
            steps.append(f"CAST(value > get({_doubles(cuts)}, feature_idx) AS INT)")
        return " + ".join(steps)

    def on_path(self, group: int, path) -> str:
        """Whether a row trains ``group`` and takes every ``(feature, right)`` of ``path``."""
        tests = {f"__trains{group // WORD_BITS}": [1 << group % WORD_BITS] * 2}
        for f, right in path:
            test = tests.setdefault(f"__above{self.positions[group][f]}_{f // WORD_BITS}", [0, 0])
            test[0] |= 1 << f % WORD_BITS
            test[1] |= right << f % WORD_BITS
        return " AND ".join(f"({word} & {mask}L) = {wanted}L" for word, (mask, wanted) in tests.items())


def group_bits(members: Sequence[Column]) -> list:
    """Columns ``__trains<w>``: bit ``g`` is set when the ``g``-th condition holds."""
    words = []
    for start in range(0, len(members), WORD_BITS):
        bits = [F.when(member, F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, member in enumerate(members[start : start + WORD_BITS])]
        word = bits[0]
        for bit in bits[1:]:
            word = word.bitwiseOR(bit)
        words.append(word.alias(f"__trains{start // WORD_BITS}"))
    return words


def groups_of_row(n_groups: int) -> Column:
    """The numbers of the groups that a row trains, as an array with nulls for the others."""
    return F.array(*[F.expr(f"CASE WHEN __trains{g // WORD_BITS} & {1 << g % WORD_BITS}L != 0 THEN {g} END") for g in range(n_groups)])


def node_statistics(rows: DataFrame, cuts: Cuts, nodes: Sequence[tuple], counting: str) -> dict[tuple, dict[int, tuple]]:
    """Per ``(group, path)`` in ``nodes`` and feature: the four side counts, then the node's positive and negative rows.

    Nodes without rows get no features. ``counting`` chooses what the side counts count, as in
    :func:`entree.operators.stats.side_statistics`.
    """
    found: dict[tuple, dict[int, tuple]] = {}
    for start in range(0, len(nodes), WORD_BITS):
        batch = nodes[start : start + WORD_BITS]
        own = " | ".join(f"CASE WHEN {cuts.on_path(*node)} THEN {1 << b}L ELSE 0L END" for b, node in enumerate(batch))
        words = sorted({f"__trains{group // WORD_BITS}" for group, _ in batch})
        marked = rows.select("label", "__x", *words, *cuts.row_bits(batch)).select("label", "__x", F.expr(own).alias("nodes"))
        sums = [F.expr(f"sum(shiftright(nodes, {b}) & 1L)").alias(f"n{b}") for b in range(len(batch))]
        totals = {r["label"]: r for r in marked.groupBy("label").agg(*sums).collect()}
        # Rows outside the nodes have no cells. A filter would make Spark work out the nodes of each row twice.
        cells = marked.select("label", "nodes", F.posexplode(F.expr("CASE WHEN nodes != 0 THEN __x END")).alias("feature_idx", "value"))
        if counting == "distinct":
            cells = cells.groupBy("feature_idx", "value", "label").agg(F.bit_or("nodes").alias("nodes"))
        sides = cells.groupBy("feature_idx", "label", F.expr(cuts.n_below()).alias("below")).agg(*sums).where("below is not null").collect()
        for b, (group, path) in enumerate(batch):
            rows_of = [totals[label][f"n{b}"] if label in totals else 0 for label in (1, 0)]
            counts = found[group, path] = {f: [0, 0, 0, 0, *rows_of] for f in range(len(cuts.by_feature))} if any(rows_of) else {}
            for r in sides if counts else ():
                right = r["below"] > cuts.positions[group][r["feature_idx"]]
                counts[r["feature_idx"]][2 * right + (r["label"] == 0)] += r[f"n{b}"]
    return found
