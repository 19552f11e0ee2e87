"""Global row numbers, the seeded hold-out split and cross-validation folds.

A global row number needs a total order.  Instead of a window over the whole
table (which pulls every row into one task), the rows are range-partitioned
by the order, the sorted partitions are checkpointed so their contents stay
fixed, and each row's number is its position inside its partition plus the
number of rows in the partitions before it.  Only one count per partition
travels through the small offsets table.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hexpulse.sources.tables import materialize

DEFAULT_SEED = 42
VALIDATION_SHARE = 0.1
N_FOLDS = 5


def with_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal") -> DataFrame:
    """Add a 0-based bigint row number in the given total order.

    Rows that tie on every order column get adjacent numbers in an arbitrary
    but fixed order; callers pass enough columns that such rows are copies.
    The partition that a row comes from breaks such ties, so that a row copied
    very often is sorted by several tasks.
    """
    ordered = materialize(df.select("*", F.spark_partition_id().alias("_from")).orderBy(*order, "_from").drop("_from"))
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + local).cast("bigint"))
            .drop("_pid", "_mid", "_offset"))


def shuffle_order(cols: list[str], seed: int = DEFAULT_SEED, key: str = "hex_id") -> list[Column]:
    """A seeded pseudo-random total order that depends on row content only.

    The first key is a 64-bit hash of the seed and the row's key, so the
    order does not change with partitioning or row order; the remaining
    columns break hash ties.
    """
    return [F.xxhash64(F.lit(seed), F.col(key)), *[F.col(c).asc_nulls_first() for c in cols]]


def holdout_split(rows: DataFrame, share: float = VALIDATION_SHARE, seed: int = DEFAULT_SEED,
                  key: str = "hex_id") -> DataFrame:
    """Mark exactly ceil(share * n) rows as validation, chosen by the seed.

    Adds is_validation and the row's shuffled position, _shuffle_pos.
    """
    numbered = with_ordinal(rows, shuffle_order(rows.columns, seed, key), "_shuffle_pos")
    n_val = -(-numbered.count() * Fraction(str(share)).numerator // Fraction(str(share)).denominator)
    return numbered.withColumn("is_validation", F.col("_shuffle_pos") < F.lit(n_val))


def kfold_assign(train_rows: DataFrame, k: int = N_FOLDS, seed: int = DEFAULT_SEED,
                 key: str = "hex_id") -> DataFrame:
    """Cut rows into k contiguous folds of a seeded order, larger folds first.

    With m rows, folds 0 .. (m mod k) - 1 hold ceil(m / k) rows and the rest
    floor(m / k), the way an unshuffled k-fold cuts an already shuffled table.
    """
    cols = [c for c in train_rows.columns if not c.startswith("_") and c != "is_validation"]
    numbered = with_ordinal(train_rows.select(*cols), shuffle_order(cols, seed, key), "_fold_pos")
    m = numbered.count()
    q, r = m // k, m % k
    j = F.col("_fold_pos")
    big = r * (q + 1)
    fold = (F.when(j < F.lit(big), F.floor(j / F.lit(q + 1)))
            .otherwise(F.lit(r) + F.floor((j - F.lit(big)) / F.lit(max(q, 1)))))
    return numbered.withColumn("fold", fold.cast("int")).drop("_fold_pos")
