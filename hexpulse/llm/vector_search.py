"""Exact search for the vectors with the highest inner products.

Queries and data are indexed in the same way: a few pivots split the space, the
vectors near a pivot form blocks, and a block is a cover tree, whose nodes hold a
centre and a covering radius.  No vector of one node can score more with any of
another than the centres' product plus what the radii allow, so a pair of nodes
is left out if that is less than the worst kth score of the queries in it.  The
same test first leaves out whole pairs of blocks, and at last single queries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexpulse.sources.tables import materialize

#: Vectors from which the pivots are chosen, and how many are; every vector is indexed.
SAMPLE, PIVOTS = 2048, 32
DATA_BLOCK, QUERY_BLOCK = 4096, 256
LEAF = 128
#: Children hold at least this many vectors; the search for them ends after as many smaller groups in a row.
CHILD = 8
#: Data blocks whose outlines one task compares with those of all query blocks.
OUTLINES = 64
LOWEST = np.iinfo(np.int64).min


def _rows(column: pd.Series) -> np.ndarray:
    return np.vstack(column.to_numpy()).astype(np.int64)


def _narrowest(points: np.ndarray) -> str:
    """The smallest kind of whole number that holds all components."""
    largest = max(-int(points.min()), int(points.max()))
    return next(kind for kind, limit in (("<i2", 2 ** 15), ("<i4", 2 ** 31), ("<i8", 2 ** 64)) if largest < limit)


def _far(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre).astype(float) ** 2).sum(axis=1))


class CoverTree:
    """Nested nodes over vectors, which are put in an order that keeps each node's together."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.nodes: list[tuple[np.ndarray, float, float, int, int, list[int]]] = []
        order: list[np.ndarray] = []
        self._grow(points, np.arange(len(points)), order, 0)
        order = np.concatenate(order)
        self.ids, self.points = ids[order], points[order]
        self.largest = int(np.abs(points).max(initial=0))

    def _grow(self, points: np.ndarray, members: np.ndarray, order: list, start: int, apart: bool = False) -> int:
        """Adds the node of members and those below it; apart says that members lie too far from each other to be split."""
        centre = points[members[0]]
        far = _far(points[members], centre)
        radius, node = far.max(), len(self.nodes)
        self.nodes.append(())
        parts, alone, left, misses = [], [], members, 0
        while len(members) > LEAF and radius > 0 and not apart and len(left) and misses < CHILD:
            near = _far(points[left], points[left[0]]) <= radius / 2
            found, left = left[near], left[~near]
            misses = 0 if len(found) >= CHILD else misses + 1
            (alone if misses else parts).append(found)
        left = np.concatenate([*alone, left])
        children = []
        if parts:
            at = start
            for part in [*parts, left] if len(left) else parts:
                children.append(self._grow(points, part, order, at, part is left))
                at += len(part)
        else:
            order.append(members)
        self.nodes[node] = (centre.astype(float), radius, float(np.sqrt((centre.astype(float) ** 2).sum())), start, start + len(members), children)
        return node


def most_possible(product, radius_a, norm_a, radius_b, norm_b):
    """No pair of vectors from two nodes has a higher inner product; works on numbers and columns."""
    return product + radius_a * norm_b + radius_b * norm_a + radius_a * radius_b + 1.0  # 1.0: for rounding


class _Best:
    """Each query's k best matches so far."""

    def __init__(self, queries: CoverTree, k: int, floors: np.ndarray):
        self.queries, self.k, self.floors = queries, k, floors
        self.scores: list[np.ndarray] = [np.empty(0, np.int64)] * len(floors)
        self.places: list[np.ndarray] = [np.empty(0, np.int64)] * len(floors)  # of the matches in the data's tree

    def search(self, data: CoverTree) -> None:
        leaves = [node for node in data.nodes if not node[-1]]
        if len(leaves) > 1:  # each query's most promising leaf tells what its matches must score at least
            promising = np.argmax(self.queries.points.astype(float) @ np.array([node[0] for node in leaves]).T, axis=1)
            for leaf in np.unique(promising):
                rows = np.flatnonzero(promising == leaf)
                scores = self._scores(data, rows, *leaves[leaf][3:5])
                if scores.shape[1] >= self.k:
                    self.floors[rows] = np.maximum(self.floors[rows], np.partition(scores, -self.k, axis=1)[:, -self.k])
        self._search(data, 0, 0)

    def _search(self, data: CoverTree, q: int, d: int) -> None:
        cq, rq, nq, q0, q1, q_children = self.queries.nodes[q]
        cd, rd, nd, d0, d1, d_children = data.nodes[d]
        if most_possible(float((cq * cd).sum()), rq, nq, rd, nd) < self.floors[q0:q1].min():
            return
        if d_children and (rd >= rq or not q_children):
            for child in d_children:
                self._search(data, q, child)
        elif q_children:
            for child in q_children:
                self._search(data, child, d)
        else:
            points = self.queries.points[q0:q1].astype(float)
            able = most_possible(points @ cd, 0.0, np.sqrt((points ** 2).sum(axis=1)), rd, nd) >= self.floors[q0:q1]
            if able.any():
                self._compare(data, q0 + np.flatnonzero(able), d0, d1)

    def _scores(self, data: CoverTree, rows: np.ndarray, d0: int, d1: int) -> np.ndarray:
        """Inner products of some queries with the data from d0 to d1; LOWEST where both have one id."""
        a, b = self.queries.points[rows], data.points[d0:d1]
        if self.queries.largest * data.largest * a.shape[1] < 2 ** 53:
            scores = (a.astype(float) @ b.T.astype(float)).astype(np.int64)
        else:
            scores = a @ b.T
        scores[self.queries.ids[rows, None] == data.ids[d0:d1]] = LOWEST
        return scores

    def _compare(self, data: CoverTree, rows: np.ndarray, d0: int, d1: int) -> None:
        scores = self._scores(data, rows, d0, d1)
        able = (scores >= self.floors[rows, None]) & (scores > LOWEST)
        for i in np.flatnonzero(able.any(axis=1)):
            row = rows[i]
            s = np.concatenate([self.scores[row], scores[i, able[i]]])
            places = np.concatenate([self.places[row], d0 + np.flatnonzero(able[i])])
            top = np.lexsort((data.ids[places], -s))[:self.k]
            self.scores[row], self.places[row] = s[top], places[top]
            if len(top) == self.k:
                self.floors[row] = max(self.floors[row], s[top[-1]])


def _blocks(vectors: DataFrame, pivots: np.ndarray, block: int, name: str) -> DataFrame:
    """One row for each block of vectors around a pivot, with its centre, radius and vectors."""

    @F.pandas_udf("int")
    def nearest(vector: pd.Series) -> pd.Series:
        if not len(vector):
            return pd.Series([], dtype="int32")
        points = _rows(vector)
        return pd.Series(np.argmin([_far(points, p) for p in pivots], axis=0).astype("int32"))

    placed = materialize(vectors.withColumn("pivot", nearest("vector")))
    parts = placed.groupBy("pivot").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))  # one row a pivot

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        points = _rows(rows["vector"])
        centre = points.mean(axis=0)
        name = int(rows["pivot"].iloc[0]) << 40 | int(rows["part"].iloc[0])
        return pd.DataFrame([{"block": name, "centre": centre, "radius": _far(points, centre).max(),
                              "norm": float(np.sqrt((centre ** 2).sum())), "ids": rows["vec_id"].to_numpy("<i8").tobytes(),
                              "points": points.astype(_narrowest(points)).tobytes()}])

    return materialize(placed.join(F.broadcast(parts), "pivot").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
                       .groupBy("pivot", "part").applyInPandas(
        gather, "block long, centre array<double>, radius double, norm double, ids binary, points binary")
    ).select(*[F.col(c).alias(f"{name}_{c}") for c in ("block", "centre", "radius", "norm", "ids", "points")])


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Vectors far from each other, from a sample of fixed size."""

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        points = _rows(rows.sort_values("vec_id")["vector"])
        chosen, far = [0], _far(points, points[0])
        while len(chosen) < PIVOTS and far.max() > 0:
            chosen.append(int(far.argmax()))
            far = np.minimum(far, _far(points, points[chosen[-1]]))
        return pd.DataFrame({"vector": list(points[chosen])})

    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE)
    return np.array([r["vector"] for r in sample.groupBy().applyInPandas(choose, "vector array<long>").collect()])


def top_matches(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best matches among all other rows for each query.

    vectors has vec_id and vector, an array of whole numbers.  Ties go to the
    smaller vec_id; a query with fewer than k other rows gets them all.  Rows
    with a null vec_id or vector, or a null within it, take no part.  Shorter
    vectors, also empty ones, count as ending with zeros.  Rows with a query's own vec_id are never its matches.
    Where several rows ask under one vec_id, they are one query: every other row
    is matched once, with its best score.
    """
    whole = materialize(vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")).where(
        "vec_id is not null and vector is not null and not exists(vector, x -> x is null)"))
    kind = "query_id long, vec_id long, score long, data_block long, place long"
    queries = whole.where(is_query).dropDuplicates(["vec_id", "vector"])
    if queries.isEmpty():
        return whole.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = whole.agg(F.greatest(F.max(F.size("vector")), F.lit(1))).first()[0]
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    whole, queries = whole.withColumn("vector", filled), queries.withColumn("vector", filled)
    pivots = choose_pivots(whole)
    data, asked = _blocks(whole, pivots, DATA_BLOCK, "data"), _blocks(queries, pivots, QUERY_BLOCK, "query")

    size = pivots.shape[1]

    def tree(pair: pd.Series, name: str) -> CoverTree:
        ids, points = np.frombuffer(pair[f"{name}_ids"], "<i8"), pair[f"{name}_points"]
        width = len(points) // (len(ids) * size)
        return CoverTree(ids, np.frombuffer(points, f"<i{width}").reshape(-1, size).astype(np.int64))

    # A group is one pair of blocks, so a task holds no more than two blocks at a time.
    def first_scores(pairs: pd.DataFrame) -> pd.DataFrame:
        queries = tree(pairs.iloc[0], "query")
        best = _Best(queries, k, np.full(len(queries.ids), LOWEST))
        best.search(tree(pairs.iloc[0], "data"))
        return pd.DataFrame({"query_block": pairs["query_block"], "floors": [best.floors.astype("<i8").tobytes()],
                             "worst": [best.floors.min()]})

    def search(pairs: pd.DataFrame) -> pd.DataFrame:
        best = _Best(tree(pairs.iloc[0], "query"), k, np.frombuffer(pairs["floors"].iloc[0], "<i8").copy())
        data = tree(pairs.iloc[0], "data")
        best.search(data)
        places = np.concatenate(best.places)
        return pd.DataFrame({"query_id": np.repeat(best.queries.ids, [len(s) for s in best.scores]), "vec_id": data.ids[places],
                             "score": np.concatenate(best.scores), "data_block": pairs["data_block"].iloc[0], "place": places})

    # Blocks meet by their centres and radii alone; vectors follow for the pairs that remain.
    outline = lambda df, name: df.select(*[f"{name}_{c}" for c in ("block", "centre", "radius", "norm")])
    product = F.aggregate(F.zip_with("query_centre", "data_centre", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    parts = -(-data.count() // OUTLINES)
    pairs = materialize(outline(asked, "query").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(
        outline(data, "data").withColumn("part", F.pmod(F.xxhash64("data_block"), F.lit(parts))), "part").select("query_block", "data_block", most_possible(
        product, F.col("query_radius"), F.col("query_norm"), F.col("data_radius"), F.col("data_norm")).alias("most"),
        (product - F.col("data_norm") * F.col("data_norm") / 2).alias("near")))
    load = lambda p: p.join(asked.select("query_block", "query_ids", "query_points"), "query_block").join(
        data.select("data_block", "data_ids", "data_points"), "data_block")
    nearest = pairs.groupBy("query_block").agg(F.max_by("data_block", "near").alias("data_block"))
    floors = materialize(load(nearest).groupBy("query_block", "data_block").applyInPandas(
        first_scores, "query_block long, floors binary, worst long"))
    found = load(pairs.join(floors, "query_block").where(F.col("most") >= F.col("worst"))).groupBy(
        "query_block", "data_block").applyInPandas(search, kind)
    once = found.repartition("query_id").groupBy("query_id", "vec_id", "data_block", "place").agg(F.max("score").alias("score"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
