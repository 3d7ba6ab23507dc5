"""Reading and writing Parquet tables by path, and exposing them to SQL.

Writers never overwrite a path that the same plan reads: a job that changes a table
either writes the next state to a new folder or stages the touched partitions first
and then replaces only those partitions (dynamic partition overwrite).
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeops.operators.mutate import same_keys


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has task slots.

    Inputs stored as a few large unsplittable files (one row group each) would
    otherwise parse on a few cores; a round-robin repartition fixes that.  Scans that
    already have enough partitions, as large inputs do, are left alone.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        narrow = df.rdd.getNumPartitions() < slots
    except Exception:  # sessions without a local SparkContext (Spark Connect) keep the scan as is
        return df
    return df.repartition(slots) if narrow else df


def table_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table with its declared schema and column order.

    Declaring the schema keeps partition values typed as declared (a ``date`` folder
    such as ``20250301`` stays a string) and puts partition columns back in place.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table, known to be empty when queries are planned."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def table_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """``table_scan``, or no rows if nothing was ever written to ``path``."""
    try:
        return table_scan(spark, path, schema)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return no_rows(spark, schema)


def completely_written(spark: SparkSession, path: str) -> bool:
    """Whether the last write to the folder ``path`` ended well, by the marker file that Spark then leaves in it."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def matching_partitions(df: DataFrame, cols: list[str], glob: str) -> DataFrame:
    """Rows whose partition folders ``cols`` match ``a/b/c``, where '*' stands for any text within a level.

    Only matching folders are read; a pattern that matches none gives no rows.
    """
    for c, level in zip(cols, glob.strip("/").split("/")):
        exact = level.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
        df = df.filter(F.col(c).like(exact.replace("*", "%")))
    return df


def clustered(df: DataFrame, cols: list[str]) -> DataFrame:
    """Group rows of each partition value into few tasks before a partitioned write.

    The rebalance hint lets adaptive execution hash rows by the partition columns,
    split a partition value that holds too many rows and merge small ones, so the
    write makes few files per folder without a hot task.
    """
    return df.hint("rebalance", *cols)


def partitioned_write(df: DataFrame, path: str, cols: list[str], mode: str = "append") -> None:
    """Write partitioned by ``cols`` with few files per partition folder."""
    clustered(df, cols).write.mode(mode).partitionBy(*cols).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, cols: list[str]) -> None:
    """Replace only the partitions present in ``df``; all others stay."""
    (clustered(df, cols).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path))


def in_partitions_of(table: DataFrame, rows: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of a stored ``table`` in the partitions that ``rows`` fall into; NULL is a partition, too.

    Only folders within the range of the first partition column are read.
    """
    first = F.col(cols[0])
    low, high = rows.agg(F.min(first), F.max(first)).first()
    return same_keys(table.filter(first.isNull() | first.between(low, high)), rows.select(*cols).distinct(), cols, "left_semi")


def empty_partitions(table: DataFrame, gone: DataFrame, cols: list[str]) -> None:
    """Remove all rows of the partitions listed in ``gone`` from a stored ``table``.

    A dynamic overwrite leaves partitions alone that get no rows, so a partition that
    lost its last row is overwritten by itself with an empty file.
    """
    if gone.isEmpty():
        return
    stored = same_keys(table.select(*cols, F.col("_metadata.file_path").alias("_file")), gone, cols, "left_semi")
    empty = no_rows(table.sparkSession, table.drop(*cols).schema)
    for row in stored.select(F.regexp_extract("_file", "^(.*)/[^/]*$", 1)).distinct().collect():
        empty.write.mode("overwrite").parquet(unquote(row[0]))


def sql_over_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` under ``name`` and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def external_table(spark: SparkSession, name: str, schema: StructType, partition_cols: list[str],
                   location: str) -> None:
    """Declare a Parquet table by location; partition columns are the last of ``schema``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet "
              f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{location}'")


def add_partition(spark: SparkSession, name: str, spec: dict, location: str | None = None) -> None:
    """Register one partition folder unless the table already knows it."""
    parts = ", ".join(f"`{k}` = '{v}'" for k, v in spec.items())
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({parts}){where}")


def register_new_partitions(spark: SparkSession, name: str) -> None:
    """Scan the table's location and register every partition folder not yet known."""
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
