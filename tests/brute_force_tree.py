"""A plain-Python trainer written straight from the tree rules, used as a brute-force check."""

import math


def entropy(p, n):
    if p == 0 or n == 0:
        return 0.0
    a, b = p / (p + n), n / (p + n)
    return -(a * math.log2(a) + b * math.log2(b))


def candidates(rows, thresholds, counting):
    """rows: list of (features tuple, label). Returns {f: (lp, ln, rp, rn, gain)}."""
    pos = sum(1 for _, y in rows if y == 1)
    neg = len(rows) - pos
    parent = entropy(pos, neg)
    out = {}
    for f, t in enumerate(thresholds):
        if counting == "distinct":
            pairs = {(x[f] + 0.0, y) for x, y in rows}
            cells = [(v <= t, y) for v, y in pairs]
        else:
            cells = [(x[f] <= t, y) for x, y in rows]
        lp = sum(1 for left, y in cells if left and y == 1)
        ln = sum(1 for left, y in cells if left and y == 0)
        rp = sum(1 for left, y in cells if not left and y == 1)
        rn = sum(1 for left, y in cells if not left and y == 0)
        total = lp + ln + rp + rn
        child = 0.0 if total == 0 else ((lp + ln) * entropy(lp, ln) + (rp + rn) * entropy(rp, rn)) / total
        gain = 1.0 if child == 0 else parent - child
        out[f] = (lp, ln, rp, rn, gain)
    return out


def fit(rows, max_depth=3, counting="distinct", reuse="tree", usable=None):
    """Returns ({node_id: (feature or None, prediction or None)}, thresholds); ``usable`` limits the features to split on."""
    if not rows:
        raise ValueError("empty")
    n_feat = len(rows[0][0])
    thresholds = [(min(x[f] for x, _ in rows) + max(x[f] for x, _ in rows)) / 2 for f in range(n_feat)]
    nodes = {}
    used = []

    def visit(n, depth, node_rows, ancestors, side):
        if depth > max_depth:
            nodes[n] = (None, 1 if side[0] > side[1] else 0)
            return
        if not node_rows:
            nodes[n] = (None, 1 if side[0] > side[1] else 0)
            return
        excluded = set(used) if reuse == "tree" else set(ancestors)
        cands = {f: c for f, c in candidates(node_rows, thresholds, counting).items() if f not in excluded and (usable is None or f in usable)}
        if not cands:
            nodes[n] = (None, 1 if side[0] > side[1] else 0)
            return
        f = max(cands, key=lambda k: (round(cands[k][4], 12), str(k)))
        lp, ln, rp, rn, _ = cands[f]
        nodes[n] = (f, None)
        used.append(f)
        left = [r for r in node_rows if r[0][f] <= thresholds[f]]
        right = [r for r in node_rows if r[0][f] > thresholds[f]]
        visit(2 * n, depth + 1, left, ancestors + [f], (lp, ln))
        visit(2 * n + 1, depth + 1, right, ancestors + [f], (rp, rn))

    visit(1, 1, rows, [], None)
    return nodes, thresholds


def route(nodes, thresholds, x):
    """The (node_id, prediction) of the leaf that a row of features reaches."""
    n = 1
    while nodes[n][0] is not None:
        n = 2 * n + (x[nodes[n][0]] > thresholds[nodes[n][0]])
    return n, nodes[n][1]
