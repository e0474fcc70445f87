"""Stored layers as Parquet folders.

No table format is assumed, so each write pattern is built from plain
Parquet writes:

* ``append_checked``: append only when names, order and types are equal.
* ``overwrite_table``: replace rows and schema; if the new rows are computed
  from the table itself, they are staged first so the table is never lost.
* ``replace_partitions``: rewrite only the date partitions a batch touched.
* ``accepted_rows`` and ``append_changes``: upsert by appending what is new to a
  change log beside the table; ``current_rows`` reads both, ``replace_rows``
  starts a new log.

They assume one writer per table at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from wattline.sources.storage import has_data_files, qualified, remove_own_path, staging_path


class SchemaMismatchError(ValueError):
    """Raised when a batch's columns or types differ from the stored table's."""


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An input table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored layer with its declared schema and column order.

    Storage-only partition columns (such as a date folder) are left out of the
    result; filters on them still prune folders. A missing table reads as empty.
    """
    if not has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _with_day(schema: StructType, day: str) -> StructType:
    """The schema with the date column ``day``, if it isn't there already."""
    return schema if day in schema.fieldNames() else StructType([*schema.fields, StructField(day, DateType())])


def is_one_of(column: str, days: list) -> Column:
    """Filter for a list of dates that may hold None."""
    known = ", ".join(f"DATE'{d}'" for d in days if d is not None)
    keep = f"{column} IN ({known})" if known else "false"
    return F.expr(f"{keep} OR {column} IS NULL" if None in days else keep)


def partitioned_scan(spark: SparkSession, path: str, schema: StructType, partition_column: str,
                     values: list | None = None) -> DataFrame:
    """Like ``table_scan`` but keeps the partition column, optionally reading
    only the given partition values (static pruning: other folders are never
    listed into the scan)."""
    if not has_data_files(spark, path):
        return spark.createDataFrame([], schema).withColumn(partition_column, F.lit(None).cast("date"))
    df = spark.read.schema(_with_day(schema, partition_column)).parquet(path)
    if values is not None:
        df = df.filter(is_one_of(partition_column, values))
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name != partition_column]
    return df.select(*cols, F.col(partition_column).cast("date").alias(partition_column))


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    if not has_data_files(spark, path):
        return None
    return spark.read.parquet(path).schema


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_same_schema(batch: DataFrame, table_schema: StructType) -> None:
    expected, actual = _shape(table_schema), _shape(batch.schema)
    if expected != actual:
        raise SchemaMismatchError(f"schema drift refused: table has {expected}, batch has {actual}")


def append_checked(batch: DataFrame, path: str, schema: StructType | None = None) -> int | None:
    """Append ``batch`` to the table at ``path`` only if its column names, order
    and types equal the table's (or ``schema`` for a table not written yet).

    A refused batch raises ``SchemaMismatchError`` before anything is written,
    so the table is unchanged.
    """
    spark = batch.sparkSession
    current = stored_schema(spark, path) or schema
    if current is not None:
        check_same_schema(batch, current)
    batch.write.mode("append").parquet(path)
    return None


def _reads_from(df: DataFrame, path: str) -> bool:
    """Whether the plan of ``df`` may read files at ``path``.

    Compares the folders that the plan's file scans start from, fully
    qualified; no file is listed. A source whose files can't be told counts as
    reading the table.
    """
    spark, target = df.sparkSession, qualified(df.sparkSession, path) + "/"
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        kind = leaf.getClass().getSimpleName()
        if kind in ("LocalRelation", "Range", "OneRowRelation"):
            continue
        if kind != "LogicalRelation" or not hasattr(leaf.relation(), "location"):
            return True
        roots = leaf.relation().location().rootPaths()
        for k in range(roots.size()):
            root = qualified(spark, roots.apply(k).toString()) + "/"
            if root.startswith(target) or target.startswith(root):
                return True
    return False


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table's rows and schema with ``df``.

    When ``df`` is computed from the table itself, a direct overwrite would
    delete its own input before reading it; the result is then written to a
    staging folder first, and the table is overwritten from that copy.
    """
    spark = df.sparkSession
    cols = partition_by or []

    def write(frame: DataFrame, target: str) -> None:
        w = frame.write.mode("overwrite")
        (w.partitionBy(*cols) if cols else w).parquet(target)

    if has_data_files(spark, path) and _reads_from(df, path):
        stage = staging_path(path)
        write(df, stage)
        write(spark.read.schema(df.schema).parquet(stage), path)
        remove_own_path(spark, stage)
    else:
        write(df, path)


def clustered(df: DataFrame, partition_by: list[str], within: list[str]) -> DataFrame:
    """Gather rows by their partition columns before a partitioned write, sorted by ``within``.

    A date folder then gets a few files instead of one per task, and Parquet
    min/max statistics prune on the ``within`` columns too. Adaptive execution
    divides a large day among several tasks and joins small ones, from the
    sizes it measured. So the rows are computed once, without a sampling pass.
    """
    return df.hint("rebalance", *map(F.col, partition_by)).sortWithinPartitions(*partition_by, *within)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Rewrite only the partitions present in ``df``; all others stay as stored.

    ``df`` may read the very partitions it replaces: a dynamic partition
    overwrite writes its files to a job staging folder and swaps each touched
    partition in only when the job commits, after every task has read its
    input. A crash during that swap can leave a partition missing, so use it
    only for tables that can be computed again.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def append_partitions(rows: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append rows to a partitioned table (appends never remove stored files).

    Rows are gathered by partition first, so a folder gets one file, not one per task.
    """
    rows.hint("rebalance", *map(F.col, partition_by)).write.mode("append").partitionBy(*partition_by).parquet(path)


# ------------------------------------------------------------------ upserts

def _log_path(path: str) -> str:
    return f"{path.rstrip('/')}_changes"


def logged_rows(spark: SparkSession, path: str, schema: StructType, day: str, days: list | None) -> DataFrame | None:
    """Rows of the change log, or None where there is no log."""
    if not has_data_files(spark, _log_path(path)):
        return None
    rows = spark.read.schema(_with_day(schema, day)).parquet(_log_path(path))
    return rows if days is None else rows.filter(is_one_of(day, days))


def current_rows(spark: SparkSession, path: str, schema: StructType, keys: list[str], version: str, day: str,
                 days: list | None = None, standing: Column | None = None) -> DataFrame:
    """The table with its change log applied, optionally only for some ``days``.

    A key's row in the log replaces its row in the table; of several in the
    log the one with the greatest ``version`` counts, since each was accepted
    for being newer than the one before. Rows that fail ``standing`` count as
    not stored.
    """
    names = _with_day(schema, day).fieldNames()
    standing = F.lit(True) if standing is None else standing
    log = logged_rows(spark, path, schema, day, days)
    if log is None:
        return partitioned_scan(spark, path, schema, day, days).filter(standing).select(*names)
    newest_first = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    latest = log.filter(standing).withColumn("_age", F.row_number().over(newest_first)).filter("_age = 1").select(*names)
    if not has_data_files(spark, path):
        return latest
    stored = partitioned_scan(spark, path, schema, day, days).filter(standing)
    return stored.join(latest.select(*keys), keys, "left_anti").select(*names).unionByName(latest)


def accepted_rows(source: DataFrame, path: str, schema: StructType, keys: list[str], version: str, day: str,
                  days: list, standing: Column | None = None, images: Sequence[str] = ()) -> DataFrame:
    """Rows of ``source`` (one per key, with its ``day``) that an upsert into the table takes.

    These are new keys and rows with a strictly greater ``version``; a stored
    NULL version is never replaced. ``replaces`` tells the two apart, and
    ``old_<column>`` holds the stored ``version`` and columns in ``images``.
    Of the touched days only these columns are read, and rows that fail
    ``standing`` don't count. The result keeps to the files stored when this is
    called, so it stays the same if it is computed again after an append.
    """
    spark, seen = source.sparkSession, [*keys, version, *images]
    stored, log = None, logged_rows(spark, path, schema, day, days)
    if has_data_files(spark, path):
        stored = partitioned_scan(spark, path, schema, day, days).select(*seen)
    if log is not None:
        rows = log.select(*seen)
        stored = rows if stored is None else stored.unionByName(rows)
    if stored is None:
        return source.withColumns({f"old_{c}": F.lit(None).cast(schema[c].dataType) for c in (version, *images)}
                                  | {"replaces": F.lit(False)})
    if standing is not None:
        stored = stored.filter(standing)
    # Cut to the batch's keys first: those of a small batch are broadcast, and the other stored rows don't move. What
    # is left is small, so the batch itself is neither sorted nor grouped again.
    old = (stored.join(source.select(*keys), keys, "left_semi").groupBy(*keys)
           .agg(F.max(F.struct(version, *images)).alias("_old")))
    newer = F.col("_old").isNull() | F.coalesce(F.col(version) > F.col(f"_old.{version}"), F.lit(False))
    return (source.join(old, keys, "left").filter(newer)
            .select(*source.columns, *[F.col(f"_old.{c}").alias(f"old_{c}") for c in (version, *images)],
                    F.col("_old").isNotNull().alias("replaces")))


def accepted_in_turn(batches: DataFrame, keys: list[str], version: str, turn: str, images: Sequence[str] = ()) -> DataFrame:
    """Like ``accepted_rows``, for many batches merged one after the other into an empty table.

    ``batches`` hold one row per key and batch. ``turn`` orders the batches (NULL:
    last), and versions must grow with it. So a row replaces the one of the batch
    before that has its key, and only a row without a version can be refused.
    """
    before = F.lag(F.struct(version, *images)).over(Window.partitionBy(*reversed(keys)).orderBy(F.asc_nulls_last(turn)))
    return (batches.withColumn("_old", before).filter(F.col("_old").isNull() | F.col(version).isNotNull())
            .select(*batches.columns, *[F.col(f"_old.{c}").alias(f"old_{c}") for c in (version, *images)],
                    F.col("_old").isNotNull().alias("replaces")))


def append_changes(accepted: DataFrame, path: str, schema: StructType, day: str, notes: Sequence[str] = (),
                   gathered: bool = False) -> None:
    """Append accepted rows to the table's change log. Nothing stored is rewritten: the cost follows the batch.

    ``notes`` are further columns that the log keeps about each change. A small
    batch is written as one file, a large one as files of bounded size. Rows are
    dealt out by day: dealing them out evenly would make Spark sort them all first.
    ``gathered`` rows are read from such files already and are appended as they lie.
    """
    rows = accepted.select(*_with_day(schema, day).fieldNames(), *notes)
    if not gathered:
        rows = rows.hint("rebalance", F.col(day)).sortWithinPartitions(day)
    rows.write.mode("append").parquet(_log_path(path))


def replace_rows(df: DataFrame, path: str, schema: StructType, day: str) -> None:
    """Overwrite a table that takes upserts, and empty its log. Also compacts it, given its own current rows."""
    spark = df.sparkSession
    overwrite_table(df, path, [day])
    if has_data_files(spark, _log_path(path)):
        overwrite_table(spark.createDataFrame([], _with_day(schema, day)), _log_path(path))
