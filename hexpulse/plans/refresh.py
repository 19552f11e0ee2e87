"""Keeping predictions current as pings arrive, without fitting the forest again."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexpulse.operators import activity, forest, labels
from hexpulse.operators.forest import FEATURES, LABEL
from hexpulse.plans import training
from hexpulse.plans.upsert import DailyStore
from hexpulse.sources import tables
from hexpulse.sources.versioned import VersionedTable


class PredictionService:
    """Saved activity, the forest fitted on its first load, and the latest predictions, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.store = DailyStore(spark, f"{self.root}/activity")

    def start(self, pings: DataFrame, label_rows: DataFrame) -> None:
        """Save the first load and the forest fitted on its labelled cells."""
        daily = self.store.merge(activity.placed_pings(pings), "first")
        tables.write_parquet(activity.cell_features(daily), f"{self.root}/first_features")
        rows = labels.features_with_labels(self._first_features(), label_rows).where(F.col(LABEL).isNotNull())
        if rows.isEmpty():
            raise training.NoTrainingRows("no active cell has a usable label")
        training.fit_on_split(rows).model.write().save(f"{self.root}/forest")

    def refresh(self, pings: DataFrame, load_id: str, targets: DataFrame) -> DataFrame:
        """Merge a load and score every target row anew; a load already merged changes nothing.

        previous_cost_of_living comes from the first load's features.  Targets
        without activity have features 0.
        """
        now = activity.cell_features(self.store.merge(activity.placed_pings(pings), load_id))
        model = RandomForestRegressionModel.load(f"{self.root}/forest")
        before = self._first_features().toDF("hex_id", *[f"first_{c}" for c in FEATURES])
        joined = labels.left_join(labels.left_join(targets.select("hex_id"), before), now.select("hex_id", *FEATURES))
        joined = joined.fillna(0, [c for c in joined.columns if c != "hex_id"])
        scored = forest.clipped_score(model, joined, "cost_of_living")
        changed = F.lit(False)
        for c in FEATURES:
            changed = changed | (F.col(c) != F.col(f"first_{c}"))
        current = scored.select(F.struct("hex_id", *FEATURES, changed.alias("changed"), "cost_of_living").alias("now"),
                                *[F.col(f"first_{c}").alias(c) for c in FEATURES])
        both = forest.clipped_score(model, current, "previous_cost_of_living")
        table = VersionedTable(self.spark, f"{self.root}/predictions")
        table.commit(both.select("now.hex_id", *[f"now.{c}" for c in FEATURES], "now.changed", "previous_cost_of_living",
                                 "now.cost_of_living"), load_id)
        return table.read()

    def _first_features(self) -> DataFrame:
        return self.spark.read.schema(tables.HEX_FEATURES).parquet(f"{self.root}/first_features")
