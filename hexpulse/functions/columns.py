"""Column expressions shared by the jobs.

Everything here is a plain Spark ``Column`` built from ``pyspark.sql.functions``
so it stays inside whole-stage code generation.  The one exception is the H3
cell, which has no built-in Spark function; it runs as an Arrow-batched
``pandas_udf`` over the vectorised kernel in :mod:`hexpulse.functions.hexgrid`
and returns the 64-bit index, which is then formatted JVM-side.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hexpulse.functions import hexgrid

# Ship the kernel's code with the UDF so executors need no installed package.
cloudpickle.register_pickle_by_value(hexgrid)

SECONDS_PER_DAY = 86400
DEFAULT_RESOLUTION = 8
# A resolution-8 cell id: 15 lower-case hex digits, "88" first, "fffff" last.
CELL_ID_PATTERN = r"\A[0-9a-f]{15}\z"


@functools.lru_cache(maxsize=None)
def _cell_index_udf(resolution: int):
    def cell_index(lat: pd.Series, lon: pd.Series) -> pd.Series:
        lat_np = pd.to_numeric(lat, errors="coerce").to_numpy(dtype=np.float64, na_value=np.nan)
        lon_np = pd.to_numeric(lon, errors="coerce").to_numpy(dtype=np.float64, na_value=np.nan)
        cells = hexgrid.cells_from_degrees(lat_np, lon_np, resolution).astype(np.int64)
        out = pd.Series(cells, dtype="Int64")
        out[cells == 0] = pd.NA
        return out

    return F.pandas_udf(cell_index, LongType())


def cell_index(lat: Column | str, lon: Column | str, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """64-bit H3 index of (lat, lon) in degrees; null for missing or non-finite input."""
    return _cell_index_udf(int(resolution))(F.col(lat) if isinstance(lat, str) else lat,
                                            F.col(lon) if isinstance(lon, str) else lon)


def cell_id(lat: Column | str, lon: Column | str, resolution: int = DEFAULT_RESOLUTION) -> Column:
    """H3 cell of (lat, lon) as 15 lower-case hex digits; null for missing input."""
    return cell_id_of_index(cell_index(lat, lon, resolution))


def cell_id_of_index(index: Column | str) -> Column:
    """A 64-bit H3 index written as lower-case hex digits; null stays null."""
    return F.lower(F.hex(F.col(index) if isinstance(index, str) else index))


def finite(c: Column) -> Column:
    """True when c is a number that is neither null, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def has_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Rows whose coordinates can be placed in a cell."""
    return finite(F.col(lat)) & finite(F.col(lon))


def epoch_to_day(ts: Column | str) -> Column:
    """UTC calendar day of epoch seconds, independent of the session time zone.

    floor(ts / 86400) days after 1970-01-01, so -1 falls on 1969-12-31.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(c / F.lit(SECONDS_PER_DAY)).cast("int"))


def nan_to_null(c: Column | str) -> Column:
    """Missing value in the Spark sense: NaN becomes null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def clip_unit(c: Column | str) -> Column:
    """Clamp to [0, 1]; null and NaN stay missing (as null)."""
    col = nan_to_null(c)
    return F.when(col < 0, F.lit(0.0)).when(col > 1, F.lit(1.0)).otherwise(col)


def label_present(c: Column | str) -> Column:
    """True when a label is usable: neither null, NaN nor an empty text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(nan_to_null(col.try_cast("double")).isNotNull(), F.lit(False))


def normalized_cell(c: Column | str) -> Column:
    """Cell id as typed by hand, without white space around it and lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"\A\s+|\s+\z", ""))


def is_cell_id(c: Column | str) -> Column:
    """True when the text is exactly 15 lower-case hex digits."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(CELL_ID_PATTERN), F.lit(False))
