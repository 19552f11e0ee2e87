"""Declared schemas, readers and writers for the mobility tables.

Every table is read with a declared schema and checked against the file's
own schema, so a renamed or retyped column fails the job instead of silently
turning into nulls.  Writers always replace earlier output.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


PINGS = _schema(("device_id", LongType()), ("lat", DoubleType()), ("lon", DoubleType()),
                ("timestamp", LongType()))
DAILY_PARTIALS = _schema(("hex_id", StringType()), ("timestamp", DateType()),
                         ("device_count", LongType()), ("record_count", LongType()),
                         ("shard_no", LongType()))
DAILY_PARTIALS_CORE = _schema(("hex_id", StringType()), ("timestamp", DateType()),
                              ("device_count", LongType()), ("record_count", LongType()))
HEX_FEATURES = _schema(("hex_id", StringType()), ("device_count", LongType()),
                       ("record_count", LongType()), ("unique_days", LongType()))
CELL_LABELS = _schema(("hex_id", StringType()), ("cost_of_living", DoubleType()))
CELL_TARGETS = _schema(("hex_id", StringType()), ("district", StringType()))
DAILY_ACTIVITY = _schema(("hex_id", StringType()), ("day", DateType()),
                         ("device_count", LongType()), ("record_count", LongType()))

LANDED = _schema(("device_id", LongType()), ("lat", DoubleType()), ("lon", DoubleType()),
                 ("timestamp", LongType()), ("hex_id", StringType()), ("day", DateType()))
BATCHED_PARTIALS = _schema(("batch_no", LongType()), ("hex_id", StringType()), ("day", DateType()),
                           ("device_count", LongType()), ("record_count", LongType()))

SCHEMAS = {
    "pings": PINGS,
    "area_pings": PINGS,
    "daily_partials": DAILY_PARTIALS,
    "hex_features": HEX_FEATURES,
    "cell_labels": CELL_LABELS,
    "cell_targets": CELL_TARGETS,
}


class SchemaMismatch(ValueError):
    """A file's columns do not match the declared schema."""


def check_schema(actual: StructType, declared: StructType, what: str) -> None:
    """Fail unless every declared column exists with the declared type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table of the data folder with its declared schema."""
    declared = schema or SCHEMAS[name]
    return read_parquet_checked(spark, table_path(data_dir, name), declared, name)


def read_parquet_checked(spark: SparkSession, path: str, declared: StructType,
                         what: str | None = None) -> DataFrame:
    """Read Parquet, failing on any file whose schema differs from the declared one.

    Columns that the folder's names hold, as in day=2025-03-03, need not be in its files.
    """
    found = spark.read.parquet(path)
    files = found.inputFiles()
    for file, schema in zip(files, file_schemas(spark, files)) if len(files) > 1 else ():
        in_names = [f.name for f in declared.fields if f"/{f.name}=" in file]
        check_schema(schema or StructType(), StructType([f for f in declared.fields if f.name not in in_names]), file)
    check_schema(found.schema, declared, what or path)
    return found.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])


#: Files whose footers or headers are read at the same time.
FILES_AT_ONCE = 32


def file_schemas(spark: SparkSession, files: list[str]) -> list[StructType | None]:
    """The schema of each Parquet file, or None where a file cannot be read; Spark's tasks read the footers."""

    def schema(file: str) -> StructType | None:
        try:
            return spark.read.option("ignoreCorruptFiles", True).parquet(file).schema
        except PySparkException:
            return None

    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        return list(pool.map(schema, files))


FILE_CHECK = StructType([StructField("file", StringType()), StructField("column_name", StringType()),
                         StructField("status", StringType()), StructField("n_rows", LongType())])


def check_files(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """(file, column_name, status, n_rows) for every file under path and every declared column.

    status is ok, missing, wrong_type, or unreadable for all columns of a file that
    is no Parquet file.  Other columns and the order of columns do not matter.
    """
    files = [r["path"] for r in spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path").collect()]
    schemas = dict(zip(files, file_schemas(spark, files)))
    readable = [f for f in files if schemas[f] is not None]
    counts = {}
    if readable:  # no column is read for this, only footers
        counted = spark.read.schema(declared).parquet(*readable).groupBy(F.col("_metadata.file_path").alias("file")).count()
        counts = {r["file"].removeprefix("file:").lstrip("/"): r["count"] for r in counted.collect()}
    rows = []
    for file, schema in schemas.items():
        types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
        n_rows = None if schema is None else counts.get(file.removeprefix("file:").lstrip("/"), 0)
        for f in declared.fields:
            status = ("unreadable" if schema is None else "missing" if f.name not in types
                      else "ok" if types[f.name] == f.dataType else "wrong_type")
            rows.append((file, f.name, status, n_rows))
    return spark.createDataFrame(rows, FILE_CHECK)


def read_csv_checked(spark: SparkSession, path: str, declared: StructType,
                     required: list[str] | None = None, multiline: bool = True,
                     position: tuple[str, str] | None = None) -> DataFrame:
    """Read CSV files with a header into the declared schema.

    The header is checked first: every required column must be present
    (columns are then bound by name, so their order in the file does not
    matter).  Quoted fields may span lines; an empty unquoted field reads as
    null and a quoted empty field as the empty string.  ``NaN`` reads as null
    for floating-point columns.  A field that is not empty but cannot be read as
    its column's type fails the read, with the field in the message.  position
    names two columns to add, by which rows sort as they stand in the files.
    """
    header = (spark.read.option("header", True).option("multiLine", multiline)
              .option("inferSchema", False).csv(path))
    names = header.columns
    for col in required or [f.name for f in declared.fields]:
        if col not in names:
            raise SchemaMismatch(f"{path}: header lacks column {col}; found {names}")
    raw = (spark.read.option("header", True).option("multiLine", multiline)
           .option("escape", '"').option("quote", '"')
           .option("nullValue", None).option("emptyValue", "")
           .option("enforceSchema", False)
           .schema(StructType([StructField(n, StringType(), True) for n in names]))
           .csv(path))
    cols = []
    for f in declared.fields:
        c = F.col(f"`{f.name}`") if f.name in names else F.lit(None)
        if f.name in names and not isinstance(f.dataType, StringType):
            value = c.try_cast(f.dataType)
            bad = (F.trim(c) != "") & value.isNull()
            c = F.when(bad, F.raise_error(F.concat(F.lit(f"{f.name} is not a {f.dataType.simpleString()}: "), c))
                       .cast(f.dataType)).otherwise(value)
        if isinstance(f.dataType, DoubleType):
            c = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
        cols.append(c.alias(f.name))
    if position:
        within = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
        cols += [F.col("_metadata.file_path").alias(position[0]), within.alias(position[1])]
    return raw.select(*cols)


def with_row_identity(df: DataFrame) -> DataFrame:
    """Add _file and _row, the stored position of each row of a file scan.

    Together they identify a row even among exact copies, independent of how
    Spark splits the files into tasks.
    """
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> str:
    """Write df as CSV with a header line; by default path must not exist yet."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quoteAll", False).option("emptyValue", '""').csv(path))
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  single_file: bool = False, mode: str = "errorifexists") -> str:
    """Write df as Parquet; by default path must not exist yet."""
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


_LOCAL_WORK_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for the session's saved tables and checkpoints.

    This is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without one gets a private folder, created once per application.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    app = sc.applicationId
    if app not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[app] = tempfile.mkdtemp(prefix="hexpulse-")
        sc.setCheckpointDir(os.path.join(_LOCAL_WORK_DIRS[app], "checkpoints"))
    return _LOCAL_WORK_DIRS[app]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job, under the shared folder."""
    return os.path.join(shared_dir(spark), "hexpulse-runs", job, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of df by checkpointing it to the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _first_line(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def read_csv_by_name(spark: SparkSession, paths: list[str], declared: StructType) -> DataFrame:
    """Read CSV files whose columns come in different orders, aligned by name.

    A multi-file CSV read binds columns by position, so files are grouped by
    their header line (one small read per file, many at a time) and each group
    is read with its own column order; the groups are then unioned by name.
    """
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        for path, header in zip(paths, pool.map(lambda p: _first_line(spark, p), paths)):
            groups.setdefault(header.strip(), []).append(path)
    frames = [read_csv_checked(spark, group, declared, multiline=False) for group in groups.values()]
    if not frames:
        return spark.createDataFrame([], declared)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def append_shard(spark: SparkSession, table_path: str, shard: DataFrame,
                 declared: StructType = DAILY_PARTIALS) -> bool:
    """Append one shard of daily partials to a table partitioned by shard_no.

    The shard's schema is checked first.  A shard_no that the table already holds is
    skipped.  Others are written aside, where readers do not look, and their complete
    folders are then moved into the table, so a half-written shard never shows and a
    stopped append can be run again.  Returns whether rows were added.
    """
    check_schema(shard.schema, declared, "shard")
    names = lambda folder: {path.rsplit("/", 1)[1] for path in list_files(spark, folder, "shard_no=", files=False)}
    present = names(table_path) if path_exists(spark, table_path) else set()
    rows = shard.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])
    aside = f"{table_path}/_aside/{uuid.uuid4().hex}"
    numbers = [int(name.split("=")[1]) for name in present if name.split("=")[1].isdigit()]
    rows.where(F.col("shard_no").isNull() | ~F.col("shard_no").isin(numbers)).write.partitionBy("shard_no").parquet(aside)
    new = sorted(names(aside) - present)
    for name in new:
        fs, whole = _file_system(spark, f"{aside}/{name}")
        if not fs.rename(whole, _file_system(spark, f"{table_path}/{name}")[1]):
            raise OSError(f"could not move {aside}/{name} into {table_path}")
    return bool(new)


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in the same run."""
    fs, p = _file_system(spark, path)
    fs.delete(p, True)


def list_files(spark: SparkSession, folder: str, prefix: str = "part-", files: bool = True) -> list[str]:
    """Full paths of the files, or else folders, in folder whose names start with prefix."""
    fs, p = _file_system(spark, folder)
    return sorted(s.getPath().toString() for s in fs.listStatus(p)
                  if s.isFile() == files and s.getPath().getName().startswith(prefix))
