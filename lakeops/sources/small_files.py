"""Merging the small files that many small writes leave in a partitioned Parquet table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from lakeops.operators.mutate import same_keys
from lakeops.sources.tables import no_rows, partitioned_write, table_or_empty, table_scan

TASK_ROWS = 100_000  # a task writes files that begin within so many rows


def stored_files(spark: SparkSession, path: str, schema: StructType, cols: list[str], *measures: Column) -> DataFrame:
    """The files of a stored table with their partition, their rows ``n_rows`` and further ``measures``."""
    rows = spark.read.schema(schema).parquet(path)
    return rows.groupBy(*cols, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n_rows"), *measures)


def _placed_files(spark: SparkSession, path: str, schema: StructType, cols: list[str], max_rows: int) -> DataFrame:
    """The files of a table, where each begins in its partition, and whether the partition has more files than it needs."""
    before = Window.partitionBy(*cols).orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*cols)
    return stored_files(spark, path, schema, cols).select(
        *cols, F.col("file").alias("_file"), "n_rows", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("_begin"),
        (F.count(F.lit(1)).over(whole) > F.ceil(F.sum("n_rows").over(whole) / max_rows)).alias("_crowded"))


def _write_full(spark: SparkSession, path: str, schema: StructType, cols: list[str], max_rows: int, files: DataFrame,
                to: str, replace: str) -> None:
    """Write the rows of ``files`` of the table at ``path`` to ``to``, in files of ``max_rows`` rows but for the last of a partition.

    A row's place in its partition follows from its file and its position there, so a partition of any
    size is cut into files by many tasks, and its rows are never ordered.  A task gets whole new files, and no more
    than ``TASK_ROWS`` rows besides its last one, whatever the size of the table.
    """
    names = schema.fieldNames()
    total = files.agg(F.sum("n_rows")).first()[0] or 0
    earlier = Window.orderBy(*cols, "_file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("_file", "_begin", (F.coalesce(F.sum("n_rows").over(earlier), F.lit(0)) - F.col("_begin")).alias("_before"))
    rows = (spark.read.schema(schema).parquet(path)
                 .select(*names, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
                 .join(F.broadcast(files), "_file"))  # one row per file, so the table's rows are not shuffled by file
    place = F.col("_begin") + F.col("_at")
    task = F.floor((F.col("_before") + place - place % max_rows) / TASK_ROWS).cast("int")
    (rows.repartitionById(total // TASK_ROWS + 1, task).select(*names)
         .write.mode("overwrite").option("partitionOverwriteMode", replace).option("maxRecordsPerFile", max_rows)
         .partitionBy(*cols).parquet(to))


def _content(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Row count and an order-free digest per partition."""
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"), digest.alias("digest"))


def merge_small_files(spark: SparkSession, path: str, schema: StructType, cols: list[str], max_rows: int) -> None:
    """Leave each partition of a stored table with as few files as ``max_rows`` rows a file allow.

    Partitions that already have no more are neither read in full nor written.  The new files are first
    written to a table beside this one (``<path>-merged``) and compared with the old ones.  If a run stops while they
    replace these, the next run takes partitions that are missing from there.  Nothing else may write to the
    table between.
    """
    path = path.rstrip("/")
    staged = f"{path}-merged"
    lost = same_keys(table_or_empty(spark, staged, schema), table_scan(spark, path, schema).select(*cols).distinct(), cols, "left_anti")
    if not lost.isEmpty():
        partitioned_write(lost, path, cols)
    crowded = _placed_files(spark, path, schema, cols, max_rows).filter("_crowded")
    if crowded.isEmpty():
        return
    _write_full(spark, path, schema, cols, max_rows, crowded, staged, "static")
    merged = table_scan(spark, staged, schema)
    old = same_keys(table_scan(spark, path, schema), F.broadcast(merged.select(*cols).distinct()), cols, "left_semi")
    if not _content(old, cols).exceptAll(_content(merged, cols)).isEmpty():
        raise RuntimeError(f"merged files of {path} differ from the old ones, which stay")
    _write_full(spark, staged, schema, cols, max_rows, _placed_files(spark, staged, schema, cols, max_rows), path, "dynamic")
    no_rows(spark, schema).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*cols).parquet(staged)
