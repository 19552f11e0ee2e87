"""Mix sources to target weights without repeating any source too often.

Each source gets a share of the mix in proportion to its weight, but at most a
set number of passes (epochs) over its own documents.  What a capped source
cannot take goes to the others by weight, as water fills vessels, until no
source is above its cap.  A source's documents are then repeated as many whole
times as its target asks, and a seeded part of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hexpulse.operators.sampling import with_ordinal
from hexpulse.sources.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"
SEED = 42
#: Running totals are first taken over slices of this many bits of the draws, 4,096 for each source.
SLICE_BITS = 51
#: Up to this many sources their table is sent to all executors, beyond it joined by shuffle.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(seed: int) -> Column:
    """The document's place in its source's seeded order, a number of 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def cycle_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give sources, in code-point order with null last, the weights in turn, again and again."""
    numbered = with_ordinal(sources, [F.col("source").asc_nulls_last()], "place")
    return numbered.select(*sources.columns, F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int")).alias("weight"))


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add each source's target; sources has source, source_size and weight."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0  # what each unit of weight gets
    while True:
        full = cap <= F.lit(level) * F.col("weight")
        kept, weight = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            level = float("inf")
            break
        raised = (total - (kept or 0.0)) / weight
        if raised <= level:
            break
        level = raised
    filled = cap if level == float("inf") else F.least(cap, F.lit(level) * F.col("weight"))
    return sources.withColumn("target", F.when(F.col("weight") > 0, filled).otherwise(F.lit(0.0)))


def plan_mix(sizes: DataFrame, weights: list[float], share: float, max_epochs: float, seed: int = SEED) -> DataFrame:
    """One row for each source: source, source_size, target, whole, cut.

    sizes has doc_id, source and size.  A document is taken whole times, and
    once more if its place in the seeded order is at most cut (null: never).
    """
    sources = materialize(cycle_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    filled = materialize(water_fill(sources, total, max_epochs).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")))
    placed = sizes.where(F.col("size") > 0).select("source", "size", draw(seed).alias("draw")).withColumn(
        "slice", F.shiftright("draw", SLICE_BITS))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy("source", "slice").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("s"), F.col("slice").alias("l"), "words",
        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    rest = (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest")
    # The slice in which the running total reaches what is left of the target decides; its documents are few.
    last = slices.join(filled.select("source", rest), F.col("s").eqNullSafe(F.col("source"))).where(
        (F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words"))).select("s", "l", "before", "rest")
    running = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    near = placed.join(last, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("l"))).withColumn("running", running)
    cuts = near.groupBy("s").agg(
        F.max(F.when(F.col("before") + F.col("running") - F.col("size") / 2 <= F.col("rest"), F.col("draw"))).alias("inside"),
        F.min(F.shiftleft("l", SLICE_BITS)).alias("start"))
    return materialize(filled.join(cuts, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "whole", F.coalesce("inside", F.col("start") - 1).alias("cut")))


def with_repeats(docs: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """docs with its source's plan and repeats, the times that the mix takes the document."""
    plan = plan.withColumnRenamed("source", "planned_source")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    extra = F.coalesce((draw(seed) <= F.col("cut")).cast("int"), F.lit(0))
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("planned_source")))
            .withColumn("repeats", F.col("whole") + extra).drop("planned_source", "whole", "cut"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): the words of each text, none for null, saved so that texts are read once."""
    return materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mix_sizes(docs: DataFrame, weights: list[float], share: float, max_epochs: float, seed: int = SEED) -> DataFrame:
    """What the mix takes of each row of docs: doc_id, size, source_size, target, repeats.

    A null source is a source of its own.  Documents without words count
    nothing.  Rows with the same doc_id are taken or left together.  An empty
    table gives an empty mix.
    """
    sizes = document_sizes(docs)
    return with_repeats(sizes, plan_mix(sizes, weights, share, max_epochs, seed), seed).select(
        "doc_id", "size", "source_size", "target", "repeats")


def mixed_documents(docs: DataFrame, weights: list[float], share: float, max_epochs: float, seed: int = SEED) -> DataFrame:
    """The rows of docs, each as often as the mix takes it; odd rows are treated as in mix_sizes."""
    plan = plan_mix(document_sizes(docs), weights, share, max_epochs, seed)
    names = docs.columns
    boxed = docs.select("doc_id", "source", F.struct(*[F.col(f"`{c}`") for c in names]).alias("document"))
    taken = with_repeats(boxed, plan, seed).where(F.col("repeats") > 0)
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), F.col("repeats")))).select("document.*")
