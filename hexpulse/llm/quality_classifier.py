"""Score documents for quality with a kernel classifier over text statistics.

Each text becomes a handful of statistics.  Random Fourier features stand in
for a Gaussian kernel over them, a ridge regression on the labels is solved
from normal equations that partitions sum up, and isotonic calibration turns
its scores into probabilities.  Calibration uses leave-one-out scores, which
follow from the same equations, so every labelled row serves both steps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexpulse.sources.tables import materialize

FEATURES = 192
#: Width of the Gaussian kernel, in standard deviations of the statistics.
KERNEL_WIDTH = 4.0
RIDGE = 1.0
SEED = 42
#: Labelled documents from which the filter learns at most, chosen by a hash of their doc_id.
LEARN_FROM = 200_000
#: Leave-one-out scores are pooled in steps of this size before calibration.
STEP = 1 / 500

_BYTES = np.arange(256)
_CLASSES = np.stack([np.isin(_BYTES, list(c)) for c in (
    range(65, 91), range(97, 123), range(48, 58), b"#*$%&|<>", b"!?", b".,;:'\"()-", b"\n", range(128, 256))]).astype(float)
STATISTICS = 8 + len(_CLASSES)


def statistics(text: bytes | None) -> list[float]:
    """Numbers that describe the whole text; all zero without a word."""
    words = text.split() if text else []
    if not words:
        return [0.0] * STATISTICS
    n = len(words)
    shares = _CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    lengths = np.fromiter(map(len, words), np.int64, n)
    return [math.log1p(n), math.log(lengths.mean()), lengths.std() / lengths.mean(),
            len(set(words)) / n ** 0.9, sum(map(eq, words, words[1:])) / n,
            1 - len(set(lines)) / len(lines), math.log1p(n / len(lines)), float((lengths == 1).mean()), *shares]


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) for every row of docs, saved so that texts are read once."""

    @F.pandas_udf("array<double>")
    def measure(text: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in text], dtype=object)

    return materialize(docs.select("doc_id", measure(F.col("text").cast("binary")).alias("statistics")))


@dataclass
class QualityModel:
    """A fitted classifier; small, whatever the number of rows it learned from."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features, the scaled statistics themselves and a constant."""
        x = np.clip((stats - self.mean) / self.spread, -6, 6)
        waves = math.sqrt(2 / len(self.phases)) * np.cos(x @ self.waves + self.phases)
        return np.hstack([waves, x / 6, np.ones((len(x), 1))])

    def predict(self, stats: np.ndarray) -> np.ndarray:
        if not len(self.scores):
            return np.full(len(stats), 0.5)
        return np.interp(self.features(stats) @ self.weights, self.scores, self.chances)


def isotonic(scores: np.ndarray, good: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising chances of a good label for rising pooled scores, by pooling adjacent violators."""
    pools: list[list[float]] = []
    for score, g, n in zip(scores, good, rows):
        pools.append([score * n, g, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    total = np.array(pools)
    return total[:, 0] / total[:, 2], total[:, 1] / total[:, 2]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.vstack(column.to_numpy())


def fit_quality(stats: DataFrame, labels: DataFrame, learn: Column) -> QualityModel:
    """Fit on the rows of stats that have a label of 0 or 1 and where learn holds.

    labels has doc_id and quality; other labels, null included, are left out.
    Without any labelled row the model gives 0.5 to every text.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("quality"))
    rows = materialize(stats.where(learn).join(known, "doc_id").select("statistics", "quality"))
    numbers = [F.col("statistics")[i] for i in range(STATISTICS)]
    n, *moments = rows.agg(F.count("*"), *[F.avg(x) for x in numbers], *[F.stddev_pop(x) for x in numbers]).first()
    rng, empty = np.random.default_rng(SEED), np.empty(0)
    waves = rng.standard_normal((STATISTICS, FEATURES)) / KERNEL_WIDTH
    phases = rng.uniform(0, 2 * math.pi, FEATURES)
    if not n:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), waves, phases, empty, empty, empty)
    mean, spread = np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:])
    model = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0), waves, phases, empty, empty, empty)

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                z = model.features(_matrix(batch["statistics"]))
                total = total + z.T @ np.column_stack([z, batch["quality"]])
        if not np.isscalar(total):
            yield pd.DataFrame({"line": range(len(total)), "sums": list(total)})

    def add(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": [lines["line"].iloc[0]], "sums": [_matrix(lines["sums"]).sum(axis=0)]})

    def solve(lines: pd.DataFrame) -> pd.DataFrame:
        equations = _matrix(lines.sort_values("line")["sums"])
        inverse = np.linalg.inv(equations[:, :-1] + RIDGE * np.eye(len(equations)))
        return pd.DataFrame({"line": range(len(inverse)), "sums": list(np.column_stack([inverse, inverse @ equations[:, -1]]))})

    # Each line of the equations is added up on its own; together they are as many numbers as features squared.
    kind = "line int, sums array<double>"
    equations = rows.mapInPandas(partial_sums, kind).groupBy("line").applyInPandas(add, kind)
    solved = np.array([r["sums"] for r in equations.groupBy().applyInPandas(solve, kind).orderBy("line").collect()])
    inverse, model.weights = solved[:, :-1], solved[:, -1]

    def left_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                z, y = model.features(_matrix(batch["statistics"])), batch["quality"].to_numpy()
                own = np.einsum("ij,jk,ik->i", z, inverse, z, optimize=True)
                score = (z @ model.weights - own * y) / np.maximum(1 - own, 1e-6)
                yield pd.DataFrame({"step": np.round(np.clip(score, -1, 2) / STEP).astype(int), "quality": y})

    steps = (rows.mapInPandas(left_out, "step long, quality double").groupBy("step")
             .agg(F.sum("quality").alias("good"), F.count("*").alias("rows")).toPandas().sort_values("step"))
    model.scores, model.chances = isotonic(steps["step"].to_numpy() * STEP, steps["good"].to_numpy(), steps["rows"].to_numpy())
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """stats' rows as (doc_id, score): the chance, 0 to 1, that the text is good."""

    @F.pandas_udf("double")
    def chance(stats: pd.Series) -> pd.Series:
        return pd.Series(model.predict(_matrix(stats)) if len(stats) else [], dtype=float)

    return stats.select("doc_id", chance("statistics").alias("score"))


def classify_documents(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, score, predicted) for every row of docs; predicted is 1 from a score of 0.5.

    Labels count only where learn, a condition on doc_id, holds.  Null texts
    score like empty ones, repeated rows alike, and only text is looked at.
    """
    stats = document_statistics(docs)
    scored = score_quality(stats, fit_quality(stats, labels, learn))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """The rows of docs whose text is scored 0.5 or more, with their columns unchanged.

    Scores are those of classify_documents, but learned from LEARN_FROM labelled
    documents at most, so that other texts are measured only once.  An empty
    table gives an empty result.
    """
    learned = (labels.where(F.col("quality").isin(0, 1) & learn).select("doc_id").distinct()
               .orderBy(F.xxhash64("doc_id")).limit(LEARN_FROM))
    model = fit_quality(document_statistics(docs.join(F.broadcast(learned), "doc_id", "left_semi")), labels, learn)

    @F.pandas_udf("boolean")
    def good(text: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.array([statistics(t) for t in text])) >= 0.5 if len(text) else [], dtype=bool)

    return docs.where(good(F.col("text").cast("binary")))
