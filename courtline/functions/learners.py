"""Small regression learners for one (player, market) group at a time.

These run inside `applyInPandas` tasks: Spark partitions the groups over the
cluster and each task fits the few hundred rows of one group with NumPy.
They follow the published algorithms:

* regression trees grown greedily on gradient and hessian sums with an L2
  penalty on leaf values (Chen and Guestrin 2016), which with squared loss
  and no penalty is the classic least-squares tree;
* gradient boosting of those trees from the label mean (Friedman 2001);
* random forests of bootstrap trees (Breiman 2001);
* a two-hidden-layer perceptron trained with Adam (Kingma and Ba 2015).

Every learner takes an explicit `numpy.random.Generator`, so a seed fixes
the result.
"""

from __future__ import annotations

import numpy as np


class Tree:
    """A fitted binary regression tree stored as flat node arrays."""

    def __init__(self):
        self.feature: list[int] = []
        self.threshold: list[float] = []
        self.left: list[int] = []
        self.right: list[int] = []
        self.value: list[float] = []

    def _add(self, value: float) -> int:
        self.feature.append(-1)
        self.threshold.append(0.0)
        self.left.append(-1)
        self.right.append(-1)
        self.value.append(value)
        return len(self.value) - 1

    def predict(self, x: np.ndarray) -> np.ndarray:
        out = np.empty(len(x))
        feature = np.asarray(self.feature)
        threshold = np.asarray(self.threshold)
        left = np.asarray(self.left)
        right = np.asarray(self.right)
        value = np.asarray(self.value)
        node = np.zeros(len(x), dtype=np.int64)
        active = feature[node] >= 0
        while active.any():
            idx = np.nonzero(active)[0]
            f = feature[node[idx]]
            go_left = x[idx, f] <= threshold[node[idx]]
            node[idx] = np.where(go_left, left[node[idx]], right[node[idx]])
            active = feature[node] >= 0
        out[:] = value[node]
        return out


def _best_split(x: np.ndarray, sorted_rows: np.ndarray, g: np.ndarray, h: np.ndarray,
                lam: float, min_child: float):
    """(gain, feature, threshold) of the best split of one node, or None.

    `sorted_rows` holds, per feature (first axis), the node's row indices
    sorted by that feature. Ties between equal gains go to the lower feature,
    then the lower position.
    """
    n_features = x.shape[1]
    xs = x[sorted_rows, np.arange(n_features)[:, None]]
    gs, hs = g[sorted_rows], h[sorted_rows]
    g_total, h_total = gs[0].sum(), hs[0].sum()
    parent = g_total * g_total / (h_total + lam)
    gl = np.cumsum(gs, axis=1)[:, :-1]
    hl = np.cumsum(hs, axis=1)[:, :-1]
    gr, hr = g_total - gl, h_total - hl
    ok = (xs[:, 1:] > xs[:, :-1]) & (hl >= min_child) & (hr >= min_child)
    if not ok.any():
        return None
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = gl * gl / (hl + lam) + gr * gr / (hr + lam) - parent
    gain = np.where(ok, gain, -np.inf)
    f, i = np.unravel_index(int(np.argmax(gain)), gain.shape)
    if not gain[f, i] > 1e-12:
        return None
    return float(gain[f, i]), int(f), float((xs[f, i] + xs[f, i + 1]) / 2.0)


def fit_tree(x: np.ndarray, g: np.ndarray, h: np.ndarray, max_depth: int | None,
             lam: float = 0.0, min_child: float = 1.0, order: np.ndarray | None = None) -> Tree:
    """Grow a tree on gradients `g` and hessians `h`; leaf value -sum(g) / (sum(h) + lam).

    Each feature's rows are sorted once (`order`, from `np.argsort(x, axis=0,
    kind="stable")`, may be passed in when many trees share `x`). A node holds
    its rows sorted by every feature; a split partitions that order stably into
    the two children, so no node sorts again and the work per node is
    proportional to its rows. `tree.fitted` holds each training row's leaf value.
    """
    tree = Tree()
    n = len(x)
    left_side = np.zeros(n, dtype=bool)
    tree.fitted = np.empty(n)

    def leaf(rows: np.ndarray) -> int:
        denom = h[rows].sum() + lam
        value = float(-g[rows].sum() / denom) if denom > 0 else 0.0
        tree.fitted[rows] = value
        return tree._add(value)

    def grow(node: int, rows: np.ndarray, sorted_rows: np.ndarray, depth: int) -> None:
        if (max_depth is not None and depth >= max_depth) or len(rows) < 2:
            return
        split = _best_split(x, sorted_rows, g, h, lam, min_child)
        if split is None:
            return
        _, f, t = split
        go_left = x[rows, f] <= t
        left_rows, right_rows = rows[go_left], rows[~go_left]
        left_side[left_rows] = True
        in_left = left_side[sorted_rows]
        left_side[left_rows] = False
        n_features = sorted_rows.shape[0]
        tree.feature[node] = f
        tree.threshold[node] = t
        tree.left[node] = leaf(left_rows)
        tree.right[node] = leaf(right_rows)
        grow(tree.left[node], left_rows,
             sorted_rows[in_left].reshape(n_features, len(left_rows)), depth + 1)
        grow(tree.right[node], right_rows,
             sorted_rows[~in_left].reshape(n_features, len(right_rows)), depth + 1)

    if order is None:
        order = np.argsort(x, axis=0, kind="stable")
    grow(leaf(np.arange(n)), np.arange(n), order.T, 0)
    return tree


class Boosted:
    """Gradient-boosted regression trees with squared loss, started from the weighted mean."""

    def __init__(self, rounds: int = 20, depth: int = 3, rate: float = 0.1, lam: float = 1.0,
                 min_child: float = 1.0):
        self.rounds, self.depth, self.rate, self.lam, self.min_child = (
            rounds, depth, rate, lam, min_child)

    def fit(self, x: np.ndarray, y: np.ndarray, w: np.ndarray | None = None, rng=None):
        w = np.ones(len(y)) if w is None else np.asarray(w, dtype=float)
        total = w.sum()
        self.base = float((w * y).sum() / total) if total != 0 else float(y.mean())
        pred = np.full(len(y), self.base)
        order = np.argsort(x, axis=0, kind="stable")
        self.trees = []
        for _ in range(self.rounds):
            tree = fit_tree(x, w * (pred - y), w, self.depth, self.lam, self.min_child, order)
            self.trees.append(tree)
            pred = pred + self.rate * tree.fitted
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        for tree in self.trees:
            out = out + self.rate * tree.predict(x)
        return out


class Forest:
    """Random forest of bootstrap least-squares trees using all features at every split."""

    def __init__(self, trees: int = 20, depth: int | None = None):
        self.n_trees, self.depth = trees, depth

    def fit(self, x: np.ndarray, y: np.ndarray, w=None, rng=None):
        rng = rng or np.random.default_rng(0)
        n = len(y)
        self.trees = []
        for _ in range(self.n_trees):
            counts = np.bincount(rng.integers(0, n, n), minlength=n).astype(float)
            rows = counts > 0
            self.trees.append(fit_tree(x[rows], -counts[rows] * y[rows], counts[rows],
                                       self.depth, 0.0, 1.0))
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        return np.mean([t.predict(x) for t in self.trees], axis=0)


class Perceptron:
    """in -> 64 -> 32 -> 1 with ReLU, dropout after the first layer, Adam on RMSE loss."""

    def __init__(self, epochs: int = 10_000, batch: int = 35, rate: float = 0.01,
                 decay: float = 1e-5, dropout: float = 0.5, hidden=(64, 32)):
        self.epochs, self.batch, self.rate, self.decay, self.dropout, self.hidden = (
            epochs, batch, rate, decay, dropout, hidden)

    def _init(self, n_in: int, rng) -> None:
        """Draw the weights; every parameter is a view into one flat vector `theta`."""
        sizes = [n_in, *self.hidden, 1]
        shapes = []
        for a, b in zip(sizes[:-1], sizes[1:]):
            shapes += [(a, b), (b,)]
        self.theta = np.empty(sum(int(np.prod(sh)) for sh in shapes))
        self.params, start = [], 0
        for (a, b), bias in zip(shapes[0::2], shapes[1::2]):
            bound = 1.0 / np.sqrt(a)
            for sh in ((a, b), bias):
                size = int(np.prod(sh))
                view = self.theta[start:start + size].reshape(sh)
                view[...] = rng.uniform(-bound, bound, sh)
                self.params.append(view)
                start += size

    def fit(self, x: np.ndarray, y: np.ndarray, w=None, rng=None):
        """Train on RMSE loss; the arrays of a step are written in place, as steps are many and short."""
        rng = rng or np.random.default_rng(0)
        self._init(x.shape[1], rng)
        theta = self.theta
        w1, c1, w2, c2, w3, c3 = self.params
        grad, gr, root = (np.empty_like(theta) for _ in range(3))
        grads, start = [], 0
        for p in self.params:
            grads.append(grad[start:start + p.size].reshape(p.shape))
            start += p.size
        g_w1, g_b1, g_w2, g_b2, g_w3, g_b3 = grads
        m = np.zeros_like(theta)
        v = np.zeros_like(theta)
        b1, b2, eps, step = 0.9, 0.999, 1e-8, 0
        n = len(y)
        for _ in range(self.epochs):
            order = rng.permutation(n)
            xs, ys = x[order], y[order]
            for start in range(0, n, self.batch):
                xb, yb = xs[start:start + self.batch], ys[start:start + self.batch]
                a1 = xb @ w1
                a1 += c1
                # What passes the first layer: positive units that are not dropped, scaled up for those that are.
                gate = a1 > 0
                if self.dropout > 0:
                    gate &= rng.random(a1.shape) >= self.dropout
                    gate = gate * (1.0 / (1.0 - self.dropout))
                a1 *= gate
                a2 = a1 @ w2
                a2 += c2
                np.maximum(a2, 0.0, out=a2)
                err = (a2 @ w3 + c3)[:, 0] - yb
                rmse = np.sqrt(np.mean(err * err))
                if rmse == 0:
                    continue
                d_out = (err / (len(err) * rmse))[:, None]
                np.matmul(a2.T, d_out, out=g_w3)
                np.add.reduce(d_out, 0, out=g_b3)
                d_a2 = d_out @ w3.T
                d_a2 *= a2 > 0
                np.matmul(a1.T, d_a2, out=g_w2)
                np.add.reduce(d_a2, 0, out=g_b2)
                d_a1 = d_a2 @ w2.T
                d_a1 *= gate
                np.matmul(xb.T, d_a1, out=g_w1)
                np.add.reduce(d_a1, 0, out=g_b1)
                step += 1
                # Adam with L2 decay, element-wise over all parameters at once.
                np.multiply(theta, self.decay, out=gr)
                gr += grad
                m *= b1
                np.multiply(gr, 1 - b1, out=root)
                m += root
                v *= b2
                np.multiply(gr, 1 - b2, out=root)
                root *= gr
                v += root
                np.divide(v, 1 - b2 ** step, out=root)
                np.sqrt(root, out=root)
                root += eps
                np.divide(m, 1 - b1 ** step, out=gr)
                gr *= self.rate
                gr /= root
                theta -= gr
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        w1, c1, w2, c2, w3, c3 = self.params
        hidden = np.maximum(np.maximum(x @ w1 + c1, 0.0) @ w2 + c2, 0.0)
        return (hidden @ w3 + c3)[:, 0]
