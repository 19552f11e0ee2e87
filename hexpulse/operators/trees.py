"""Regression trees grown whole within a task, many trees at once.

A forest of thousands of deep trees on some thousand rows has far more nodes than
rows.  MLlib collects statistics of every possible threshold for each node, which
then takes most of the time.  Here tasks get the rows and grow some of the trees each, level
by level, looking only at values that occur in a node.  What a tree may do is as in
MLlib: rows are drawn with Poisson weights, thresholds lie between values or else
quantiles, and a node tries only the features drawn for it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd

#: Thresholds of one feature, at most, plus one.
MAX_BINS = 256
#: Groups of like rows, over all trees, that are split at the same time.
ROWS_AT_ONCE = 400_000
NODES = "tree int, node int, feature int, threshold double, left int, right int, n_rows long, prediction double"


def thresholds(values: np.ndarray) -> np.ndarray:
    """Midpoints between all different values; of too many, those at which the rows so far are nearest to equal shares."""
    distinct, counts = np.unique(values, return_counts=True)
    middle = (distinct[1:] + distinct[:-1]) / 2
    if len(middle) < MAX_BINS:
        return middle
    share, upto, chosen = len(values) / MAX_BINS, np.cumsum(counts).tolist(), []
    for i in range(len(middle)):
        wanted = share * (len(chosen) + 1)
        if abs(upto[i] - wanted) < abs(upto[i + 1] - wanted):
            chosen.append(i)
    return middle[chosen]


def grow(x: np.ndarray, y: np.ndarray, trees: np.ndarray, seed: int, depth: int, leaf: int, tried: int, to_split: int = 2) -> pd.DataFrame:
    """The nodes of the numbered trees on rows x with labels y, as in NODES.

    depth is the greatest depth, leaf the fewest rows of a leaf, tried the number of
    features drawn for each node and to_split the fewest rows of a node that is split.
    Rows in the same order give the same trees.
    """
    return pd.concat(grow_some(x, y, trees, seed, depth, leaf, tried, to_split))


def in_order(rows: pd.DataFrame, features: list[str], label: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of rows in the order of _place, so that the same rows give the same trees."""
    rows = rows.sort_values(["_place", *features, label])
    return rows[features].to_numpy(float), rows[label].to_numpy(float)


def grow_some(x: np.ndarray, y: np.ndarray, trees: np.ndarray, seed: int, depth: int, leaf: int, tried: int, to_split: int = 2) -> Iterator[pd.DataFrame]:
    """As grow, but gives some trees at a time, so that the nodes of all need not fit in memory."""
    cuts = [thresholds(column) for column in x.T]
    for some, levels in _grown(x, y, cuts, trees, seed, depth, leaf, tried, to_split):
        yield _nodes(some, levels, cuts)


def grown_sums(x: np.ndarray, y: np.ndarray, trees: np.ndarray, seed: int, leaf: int, tried: int, held: np.ndarray, depths: list[int], splits: list[int]) -> np.ndarray:
    """staged_sums of the rows held for the trees that grow gives for the greatest of depths.

    Rows go down while the trees grow, so that no nodes are kept.  depths ascend.
    """
    cuts = [thresholds(column) for column in x.T]
    below, kind = np.unique(_bins(held, cuts), axis=0, return_inverse=True)
    sums = np.zeros((len(below), len(depths) * len(splits)))
    for some, levels in _grown(x, y, cuts, trees, seed, depths[-1], leaf, tried, 2):
        sums += _sums(len(some), levels, below.ravel(), len(cuts), depths, splits)
    return sums[kind.ravel()]


def _bins(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)])


def _grown(x, y, cuts, trees, seed, depth, leaf, tried, to_split) -> Iterator[tuple[np.ndarray, Iterator[tuple]]]:
    """Some of the trees at a time, with their levels."""
    alike, group = np.unique(_bins(x, cuts), axis=0, return_inverse=True)  # rows that no threshold separates
    at_once = max(1, ROWS_AT_ONCE // len(alike))
    for at in range(0, len(trees), at_once):
        some = trees[at:at + at_once]
        yield some, _levels(alike, group.ravel(), y, some, seed, depth, leaf, tried, to_split)


def _levels(bins, group, y, trees, seed, depth, leaf, tried, to_split) -> Iterator[tuple]:
    """From the roots down, each level's nodes: tree, feature (-1 for a leaf), cut, rows and prediction.

    The next level has the two children of each split node, in the same order.
    """
    drawn = (np.random.default_rng([seed, t]).poisson(1.0, len(y)) for t in trees)
    n, total = np.concatenate([[np.bincount(group, w, len(bins)), np.bincount(group, w * y, len(bins))] for w in drawn], axis=1)
    mean = total / np.maximum(n, 1)
    node, row = np.divmod(np.flatnonzero(n), len(bins))
    n, mean = n[n > 0], mean[n > 0]
    features, bins = bins.shape[1], bins.ravel()
    row *= features  # where a row's bins begin
    random, tree = np.random.default_rng([seed, trees[0], len(trees)]), trees
    for level in range(depth + 1):
        size = np.bincount(node, n, len(tree))
        prediction = np.bincount(node, n * mean, len(tree)) / np.maximum(size, 1)
        feature, cut = np.full(len(tree), -1), np.zeros(len(tree), int)
        if level < depth and len(node):
            _best_cuts(bins, node, row, n, mean - prediction[node], size, leaf, to_split, random.random((len(tree), features)).argsort(axis=1)[:, :tried], feature, cut)
        yield tree, feature, cut, size, prediction
        split = feature >= 0
        if not split.any():
            break
        stays = np.flatnonzero(split[node])
        node, row, n, mean = node[stays], row[stays], n[stays], mean[stays]
        node = 2 * (np.cumsum(split) - 1)[node] + (bins[row + feature[node]] > cut[node])
        tree = np.repeat(tree[split], 2)


def _nodes(trees, levels, cuts) -> pd.DataFrame:
    """The nodes of all levels as in NODES."""
    tree, feature, cut, size, prediction = map(np.concatenate, zip(*levels))
    inner = feature >= 0
    left = len(trees) + 2 * (np.cumsum(inner) - 1)
    order = np.argsort(tree, kind="stable")
    number = np.empty(len(tree), int)
    number[order] = np.arange(len(tree)) - np.searchsorted(tree[order], tree[order])
    threshold = np.full(len(tree), np.nan)
    for f, c in enumerate(cuts):
        threshold[feature == f] = c[cut[feature == f]]
    whole = lambda of: pd.Series(pd.arrays.IntegerArray(of.astype(np.int32), ~inner))
    child = lambda at: whole(number[np.where(inner, at, 0)])
    return pd.DataFrame({"tree": tree, "node": number, "feature": whole(feature), "threshold": threshold,
                         "left": child(left), "right": child(left + 1), "n_rows": size.astype(int), "prediction": prediction})


def _sums(n_trees, levels, below, features, depths, splits) -> np.ndarray:
    """For each row and each choice of depth and split, the sum over the trees of the prediction where the row stops."""
    rows = len(below) // features
    node, row = np.tile(np.arange(n_trees), rows), np.repeat(np.arange(rows) * features, n_trees)
    pair, found, above = np.arange(len(node)), np.zeros((len(splits), len(node))), np.full(n_trees, np.inf)
    sums = np.empty((rows, len(depths), len(splits)))
    total = lambda: found.reshape(len(splits), rows, n_trees).sum(axis=2).T
    for level, (_, feature, cut, size, prediction) in enumerate(levels):
        inner, value = feature >= 0, prediction[node]
        for i, split in enumerate(splits):
            # Where the node above had too few rows, the row has stopped before.
            stops = (above >= split) & (~inner | (size < split) | (level in depths))
            here = np.flatnonzero(stops[node])
            found[i, pair[here]] = value[here]
        if level in depths:
            sums[:, depths.index(level)] = total()
        stays = np.flatnonzero(inner[node])
        node, row, pair = node[stays], row[stays], pair[stays]
        node = 2 * (np.cumsum(inner) - 1)[node] + (below[row + feature[node]] > cut[node])
        above = np.repeat(size[inner], 2)
    for i, depth in enumerate(depths):
        if depth > level:
            sums[:, i] = total()
    return sums.reshape(rows, -1)


def _best_cuts(bins, node, row, n, off, size, leaf, to_split, features, feature, cut) -> None:
    """Set each node's feature and cut to those that lower its squared error most; off is each label less its node's mean."""
    error = np.bincount(node, n * off ** 2, len(size))
    best = np.where(size < to_split, np.inf, 1e-9 * error)  # less is a rounding error
    place = len(node).bit_length()
    for tried in features.T:
        key = np.sort((node * MAX_BINS + bins[row + tried[node]] << place) + np.arange(len(node)))  # faster than argsort
        order, key = key & (1 << place) - 1, key >> place
        last = np.flatnonzero(np.r_[key[1:] != key[:-1], True])
        at, value = key[last] // MAX_BINS, key[last] % MAX_BINS
        start = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        count, total = np.cumsum(n[order])[last], np.cumsum((n * off)[order])[last]
        before = np.repeat(np.r_[0, start[1:]], np.diff(np.r_[start, len(at)])) - 1
        count, total = (c - np.where(before < 0, 0, c[before]) for c in (count, total))
        rest = size[at] - count
        gain = np.where((count >= leaf) & (rest >= leaf), total ** 2 * size[at] / np.maximum(count * rest, 1), 0)
        top = np.zeros(len(size))
        top[at[start]] = np.maximum.reduceat(gain, start)
        found = np.flatnonzero((gain == top[at]) & (gain > best[at]))[::-1]  # of equal ones, the lowest is set last
        feature[at[found]], cut[at[found]] = tried[at[found]], value[found]
        best = np.maximum(best, top)


def staged_sums(nodes: pd.DataFrame, x: np.ndarray, depths: list[int], splits: list[int]) -> np.ndarray:
    """For each row of x and each choice of depth and split, numbered in this order, the sum of the trees' predictions.

    Each choice stands for the trees cut at that depth and where a node has fewer rows than split.
    """
    nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
    tree, size, prediction = (nodes[c].to_numpy() for c in ("tree", "n_rows", "prediction"))
    starts = np.r_[True, tree[1:] != tree[:-1]]
    roots = np.flatnonzero(starts)
    offset, leaf = roots[np.cumsum(starts) - 1], nodes["left"].isna().to_numpy()
    left, right = (offset + nodes[c].fillna(0).to_numpy(int) for c in ("left", "right"))
    feature, threshold = nodes["feature"].fillna(0).to_numpy(int), nodes["threshold"].to_numpy(float)
    values = _cut_predictions(roots, leaf, left, right, size, prediction, depths, splits)
    sums, at_once = [np.empty((0, len(values)))], max(1, 100_000 // len(roots))
    for at in range(0, len(x), at_once):
        part = x[at:at + at_once]
        node, row = np.tile(roots, len(part)), np.repeat(np.arange(len(part)), len(roots))
        inner = np.flatnonzero(~leaf[node])
        while len(inner):
            now = node[inner]
            node[inner] = now = np.where(part[row[inner], feature[now]] <= threshold[now], left[now], right[now])
            inner = inner[~leaf[now]]
        sums.append(np.column_stack([v[node].reshape(len(part), -1).sum(axis=1) for v in values]))
    return np.concatenate(sums)


def _cut_predictions(level, leaf, left, right, size, prediction, depths, splits) -> np.ndarray:
    """For each choice of depth and split, every node's prediction, or that of the node above it at which the tree is cut."""
    choices = list(itertools.product(depths, splits))
    values, cut, depth = np.tile(prediction, (len(choices), 1)), np.zeros((len(choices), len(leaf)), bool), 0
    while len(level):
        inner = level[~leaf[level]]
        for i, (deepest, split) in enumerate(choices):
            cut[i, inner] |= (size[inner] < split) | (depth >= deepest)
            for child in (left[inner], right[inner]):
                cut[i, child] = cut[i, inner]
                values[i, child] = np.where(cut[i, inner], values[i, inner], prediction[child])
        level, depth = np.r_[left[inner], right[inner]], depth + 1
    return values
