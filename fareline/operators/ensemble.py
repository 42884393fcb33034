"""A saved tree ensemble: vectorised scoring and its path-dependent Shapley values.

A run's score for a row starts at node 0 of every tree, goes to the left child when
the split feature is ``<= threshold`` and to the right child otherwise, including
when the value is NULL (or NaN), and sums ``tree_weight`` times the reached leaf's
prediction.  Features are matched to ``split.feature_index`` by name through the
registered version's ``feature_names``.  A run that was trained on imputed values stores
them with its splits (``missing_value``); a NULL then goes where that value goes.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from fareline.sources.registry import ModelVersion, collect_run_nodes

# Paths of more features than this would need tables of more than 256 sets a leaf.
TABLE_DEPTH = 8


@dataclass
class Tree:
    tree_id: int
    weight: float
    nodes: dict[int, tuple]  # node_id -> (left, right, feature_index, threshold, prediction, raw_count)
    null_left: set[int] = field(default_factory=set)  # nodes whose imputed value goes left

    def is_leaf(self, node_id: int) -> bool:
        return self.nodes[node_id][0] < 0


@dataclass
class TreeEnsemble:
    run_id: str
    feature_names: tuple[str, ...]
    trees: list[Tree] = field(default_factory=list)

    @classmethod
    def from_rows(cls, run_id: str, feature_names, rows) -> "TreeEnsemble":
        by_tree: dict[int, Tree] = {}
        for r in rows:
            t = by_tree.setdefault(r["tree_id"], Tree(r["tree_id"], float(r["tree_weight"]), {}))
            t.nodes[r["node_id"]] = (r["left_child"], r["right_child"], r["feature_index"],
                                     r["threshold"], float(r["prediction"]), float(r["raw_count"]))
            imputed = r["missing_value"] if "missing_value" in r else None
            if imputed is not None and r["threshold"] is not None and imputed <= r["threshold"]:
                t.null_left.add(r["node_id"])
        trees = [by_tree[k] for k in sorted(by_tree)]
        for t in trees:
            if 0 not in t.nodes:
                raise ValueError(f"tree {t.tree_id} of run {run_id} has no root node")
        return cls(run_id, tuple(feature_names), trees)

    @classmethod
    def load(cls, tree_nodes: DataFrame, version: ModelVersion) -> "TreeEnsemble":
        return cls.from_rows(version.run_id, version.feature_names,
                             collect_run_nodes(tree_nodes, version.run_id))

    # ---- NumPy traversal, used inside Arrow batches on the executors ---------------------

    def compiled(self) -> list[tuple]:
        """Per tree: weight and flat arrays (left, right, feature, threshold, null_left, value, is_leaf, root)."""
        out = []
        for tree in self.trees:
            ids = sorted(tree.nodes)
            pos = {nid: i for i, nid in enumerate(ids)}
            node = [tree.nodes[n] for n in ids]
            leaf = np.array([nd[0] < 0 for nd in node])
            for nd in node:
                if nd[0] >= 0 and (nd[0] not in pos or nd[1] not in pos):
                    raise ValueError(f"tree {tree.tree_id} of run {self.run_id} points to a missing node")
            left = np.array([pos[nd[0]] if nd[0] >= 0 else -1 for nd in node])
            right = np.array([pos[nd[1]] if nd[0] >= 0 else -1 for nd in node])
            # An inner node without a split compares against NULL, so every row goes
            # right: a NaN threshold makes ``x <= threshold`` false for all x.
            feat = np.array([nd[2] if nd[0] >= 0 and nd[2] is not None else 0 for nd in node], dtype=np.int64)
            thr = np.array([nd[3] if nd[0] >= 0 and nd[2] is not None and nd[3] is not None else np.nan
                            for nd in node], dtype=np.float64)
            val = np.array([nd[4] for nd in node], dtype=np.float64)
            null_left = np.array([n in tree.null_left for n in ids])
            out.append((tree.weight, left, right, feat, thr, null_left, val, leaf, pos[0]))
        return out

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Scores of the rows of ``x`` (columns in ``feature_names`` order, NaN for NULL)."""
        return predict_compiled(self.compiled(), x)

    def staged_predict(self, x: np.ndarray) -> np.ndarray:
        """[rows, trees]: column k is the score of the first k + 1 trees."""
        return predict_compiled(self.compiled(), x, staged=True)

    # ---- Shapley values -----------------------------------------------------------------

    def leaf_paths(self) -> "LeafPaths":
        """Every leaf of every tree with, per distinct feature on its path, the interval a
        value must fall in to follow the path, whether a NULL follows it, and the share
        of training rows (by ``raw_count``) that follow it."""
        records = []
        for tree in self.trees:
            stack = [(0, {})]
            while stack:
                node_id, path = stack.pop()
                left, right, feature, threshold, value, count = tree.nodes[node_id]
                if left < 0:
                    records.append((tree.weight * value, path))
                    continue
                if feature is None or threshold is None:
                    # No split: every row, whatever it knows, goes right.
                    stack.append((right, path))
                    continue
                for child, goes_left in ((left, True), (right, False)):
                    child_count = tree.nodes[child][5]
                    ratio = child_count / count if count > 0 else 0.0
                    lo, hi, null_ok, z = path.get(feature, (-np.inf, np.inf, True, 1.0))
                    if goes_left:
                        hi = min(hi, threshold)
                    else:
                        lo = max(lo, threshold)
                    null_ok = null_ok and goes_left == (node_id in tree.null_left)
                    new_path = dict(path)
                    new_path[feature] = (lo, hi, null_ok, z * ratio)
                    stack.append((child, new_path))
        depth = max(1, max(len(p) for _, p in records))
        n = len(records)
        lp = LeafPaths(
            value=np.array([v for v, _ in records]),
            feature=np.zeros((n, depth), dtype=np.int64),
            lo=np.full((n, depth), -np.inf),
            hi=np.full((n, depth), np.inf),
            null_ok=np.ones((n, depth), dtype=bool),
            z=np.ones((n, depth)),
            n_features=len(self.feature_names),
        )
        for i, (_, path) in enumerate(records):
            for j, (f, (lo, hi, null_ok, z)) in enumerate(sorted(path.items())):
                lp.feature[i, j], lp.lo[i, j], lp.hi[i, j] = f, lo, hi
                lp.null_ok[i, j], lp.z[i, j] = null_ok, z
        return lp


@dataclass
class LeafPaths:
    value: np.ndarray     # [L] weighted leaf values
    feature: np.ndarray   # [L, D] feature index per path slot (padding: any, with z = 1)
    lo: np.ndarray        # [L, D] value must be > lo ...
    hi: np.ndarray        # [L, D] ... and <= hi
    null_ok: np.ndarray   # [L, D] a NULL follows the path
    z: np.ndarray         # [L, D] share of training rows following the path at this feature
    n_features: int

    def base_value(self) -> float:
        """Expected score with no feature known: sum of leaf values times path shares."""
        return float(np.sum(self.value * np.prod(self.z, axis=1)))

    def shap(self, x: np.ndarray, chunk_cells: int = 1_000_000) -> np.ndarray:
        """Path-dependent tree Shapley values, one column per feature.

        A leaf's contributions depend only on which of its path's features the row follows.  Up to
        ``TABLE_DEPTH`` features they are looked up, so a row costs one look-up per leaf.
        """
        x = np.asarray(x, dtype=np.float64)
        n_leaves, depth = self.feature.shape
        out = np.zeros((x.shape[0], self.n_features))
        tabled = depth <= TABLE_DEPTH
        step = max(1, chunk_cells // max(1, n_leaves * (1 if tabled else depth * ((depth + 1) // 2))))
        for start in range(0, x.shape[0], step):
            rows = x[start:start + step]
            if not tabled:
                xs = rows[:, self.feature]                                 # [n, L, D]
                contrib = self._contributions(self._follows(xs))
                out[start:start + step] = contrib.reshape(contrib.shape[0], -1) @ self._onehot()
                continue
            followed = np.zeros((rows.shape[0], n_leaves), dtype=np.uint8)
            for f, (cuts, bits) in enumerate(self._bits):
                code = np.where(np.isnan(rows[:, f]), len(cuts) + 1, np.searchsorted(cuts, rows[:, f]))
                followed += bits[code]
            total, found = out[start:start + step], np.empty((rows.shape[0], self.n_features))
            for table, pattern in zip(self._table, np.ascontiguousarray(followed.T), strict=True):
                total += np.take(table, pattern, axis=0, out=found, mode="clip")
        return out

    def _follows(self, xs: np.ndarray) -> np.ndarray:
        """1 where a value [..., L, D] follows the path at its slot, else 0."""
        return np.where(np.isnan(xs), self.null_ok, (xs > self.lo) & (xs <= self.hi)).astype(np.float64)

    def _onehot(self) -> np.ndarray:
        onehot = np.zeros((self.feature.size, self.n_features))
        onehot[np.arange(self.feature.size), self.feature.reshape(-1)] = 1.0
        return onehot

    @functools.cached_property
    def _bits(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per feature: its thresholds, and for each interval between them (then for NULL) the
        path slots of every leaf that a value there follows, as bits."""
        out = []
        for f in range(self.n_features):
            own = self.feature == f
            ends = np.concatenate([self.lo[own], self.hi[own]])
            cuts = np.unique(ends[np.isfinite(ends)])
            values = np.concatenate([cuts, [np.inf, np.nan]])              # one of each interval
            follows = self._follows(np.broadcast_to(values[:, None, None], (len(values), *own.shape))) * own
            out.append((cuts, (follows @ (1 << np.arange(own.shape[1]))).astype(np.uint8)))
        return out

    @functools.cached_property
    def _table(self) -> np.ndarray:
        """[L, 2^D, features]: Shapley values of each leaf's game for every set of followed slots."""
        n_leaves, depth = self.feature.shape
        sets = (np.arange(1 << depth)[:, None] >> np.arange(depth)) & 1
        table = np.zeros((n_leaves, 1 << depth, self.n_features))
        for leaf in range(n_leaves):
            one = LeafPaths(*[a[leaf:leaf + 1] for a in (self.value, self.feature, self.lo, self.hi, self.null_ok, self.z)], self.n_features)
            table[leaf] = one._contributions(sets[:, None, :].astype(np.float64))[:, 0] @ one._onehot()
        return table

    def _contributions(self, o: np.ndarray) -> np.ndarray:
        """Shapley values per leaf and path slot, [n, L, D], where ``o`` says which slots are followed.

        For one leaf the game is ``v * prod_f (o_f if f known else z_f)``, where
        ``o_f`` says whether the row follows the path at feature f.  Its Shapley
        value for feature i is ``v (o_i - z_i) * integral_0^1 prod_{j != i}
        (z_j + t (o_j - z_j)) dt``; the integrand is a polynomial of degree < D, so
        Gauss-Legendre with ceil(D / 2) nodes is exact.  Leaves add up.
        """
        nodes, weights = np.polynomial.legendre.leggauss(max(1, (self.feature.shape[1] + 1) // 2))
        t = (nodes + 1.0) / 2.0
        diff = o - self.z
        factors = self.z[None, :, :, None] + diff[..., None] * t           # [n, L, D, K]
        if np.all(self.z > 0):
            # Every factor is at least z (1 - t) > 0: divide the full product.
            others = np.prod(factors, axis=2, keepdims=True) / factors
        else:
            ones = np.ones_like(factors[:, :, :1, :])
            prefix = np.cumprod(np.concatenate([ones, factors[:, :, :-1, :]], axis=2), axis=2)
            suffix = np.cumprod(np.concatenate([ones, factors[:, :, :0:-1, :]], axis=2),
                                axis=2)[:, :, ::-1, :]
            others = prefix * suffix
        return self.value[None, :, None] * diff * (others @ (weights / 2.0))


def predict_compiled(trees: list[tuple], x: np.ndarray, staged: bool = False) -> np.ndarray:
    """Walk every row down every tree at once: one vectorised step per tree level.

    A row goes left when ``x <= threshold``; NaN (a NULL) goes right, or left where the
    run's imputed value does.  Trees are summed in order, so the result does not depend on batching.
    """
    columns = np.asarray(x, dtype=np.float64).T
    n = columns.shape[1]
    cells, rows = columns.reshape(-1), np.arange(n)
    nulls = np.isnan(cells).any()
    total = np.zeros(n)
    stages = np.empty((n, len(trees))) if staged else None
    for k, (weight, left, right, feat, thr, null_left, val, leaf, root) in enumerate(trees):
        # A leaf leads to itself; next to each other, a node's children are found by one look-up.
        own = np.arange(len(leaf))
        children = np.stack([np.where(leaf, own, right), np.where(leaf, own, left)], axis=1).reshape(-1)
        starts, node = feat * n, np.full(n, root)
        while not leaf[node].all():
            value = cells[starts[node] + rows]
            go_left = value <= thr[node]
            if nulls:
                go_left |= np.isnan(value) & null_left[node]
            node = children[2 * node + go_left]
        total = total + weight * val[node]
        if staged:
            stages[:, k] = total
    return stages if staged else total
