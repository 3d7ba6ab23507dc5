"""Jobs on the purchases table, partitioned by the calendar hour of the purchase time.

Writers hand over purchase rows only; the partition value ``hour_bucket``
('yyyy-MM-dd-HH', NULL for a NULL time) is derived from ``itemPruchasedAtTime`` on
write, so rows of one hour share a folder whatever their day.  Time-range reads add
the matching bucket bounds, which prunes folders on plain Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeops.functions.readings import hour_bucket
from lakeops.session import new_work_dir
from lakeops.sources.schemas import declared
from lakeops.sources.tables import (external_table, overwrite_partitions, partitioned_write,
                                    read_input, register_new_partitions, table_scan)

TIME_COL = "itemPruchasedAtTime"
BUCKET = "hour_bucket"
PURCHASE_SCHEMA = declared(f"purchase_id bigint, itemId bigint, itemName string, {TIME_COL} timestamp_ntz")
TABLE_SCHEMA = declared(f"purchase_id bigint, itemId bigint, itemName string, {TIME_COL} timestamp_ntz, "
                        f"{BUCKET} string")
PURCHASE_COLS = PURCHASE_SCHEMA.fieldNames()


def with_bucket(rows: DataFrame) -> DataFrame:
    return rows.select(*PURCHASE_COLS, hour_bucket(F.col(TIME_COL)).alias(BUCKET))


def create_hourly_table(spark: SparkSession, name: str, location: str) -> None:
    """Declare an empty purchases table partitioned by calendar hour at ``location``."""
    external_table(spark, name, TABLE_SCHEMA, [BUCKET], location)


def append_hourly(rows: DataFrame, location: str) -> None:
    """Append rows into their hour partitions; the same id in one hour is kept as often as it comes."""
    partitioned_write(with_bucket(rows), location, [BUCKET], mode="append")


def overwrite_hours(rows: DataFrame, location: str) -> None:
    """Replace exactly the hour partitions holding at least one of ``rows``; others stay."""
    overwrite_partitions(with_bucket(rows), location, [BUCKET])


def read_hourly(spark: SparkSession, location: str) -> DataFrame:
    return table_scan(spark, location, TABLE_SCHEMA)


def read_time_range(spark: SparkSession, location: str, start: str, end: str) -> DataFrame:
    """Rows with start <= time < end; bucket bounds let the scan skip other hour folders."""
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    rows = read_hourly(spark, location)
    return rows.filter((F.col(BUCKET) >= hour_bucket(lo)) & (F.col(BUCKET) <= hour_bucket(hi))
                       & (F.col(TIME_COL) >= lo) & (F.col(TIME_COL) < hi))


def _purchases(spark, data_dir, batches: list[int] | None = None) -> DataFrame:
    rows = read_input(spark, data_dir, "purchases")
    if batches is not None:
        rows = rows.filter(F.col("batch_no").isin(batches))
    return rows.select(*PURCHASE_COLS)


def _table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def purchases_hourly_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the empty hour-partitioned table, append batches 1 and 2, read it through its name."""
    location = new_work_dir(spark, "purchases-append") + "/purchases"
    name = _table_name("purchases")
    create_hourly_table(spark, name, location)
    for b in (1, 2):
        append_hourly(_purchases(spark, data_dir, [b]), location)
    register_new_partitions(spark, name)
    return spark.table(name).select(*TABLE_SCHEMA.fieldNames())


def purchases_overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches 1 and 2 appended, then batch 3 replaces only the hours it touches."""
    location = new_work_dir(spark, "purchases-overwrite") + "/purchases"
    append_hourly(_purchases(spark, data_dir, [1, 2]), location)
    overwrite_hours(_purchases(spark, data_dir, [3]), location)
    return read_hourly(spark, location)


def _all_batches(spark, data_dir, name) -> str:
    location = new_work_dir(spark, name) + "/purchases"
    append_hourly(_purchases(spark, data_dir), location)
    return location


def purchases_time_range(spark: SparkSession, data_dir: str, start: str = "2025-03-10 00:00:00",
                         end: str = "2025-03-11 00:00:00") -> DataFrame:
    """Purchases within [start, end) read from the hour-partitioned table."""
    location = _all_batches(spark, data_dir, "purchases-range")
    return read_time_range(spark, location, start, end).select(*PURCHASE_COLS)


def purchases_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour partitions with their row counts and distinct item ids."""
    location = _all_batches(spark, data_dir, "purchases-counts")
    return (read_hourly(spark, location).groupBy(BUCKET)
            .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("itemId").alias("distinct_items")))


def purchases_register_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch 1 written, the table declared by location, batches 2 and 3 appended by path and
    their new hour partitions registered; then every row read through the table."""
    location = new_work_dir(spark, "purchases-register") + "/purchases"
    append_hourly(_purchases(spark, data_dir, [1]), location)
    name = _table_name("purchases")
    create_hourly_table(spark, name, location)
    register_new_partitions(spark, name)
    for b in (2, 3):
        append_hourly(_purchases(spark, data_dir, [b]), location)
    register_new_partitions(spark, name)
    return spark.table(name).select(*TABLE_SCHEMA.fieldNames())


def purchases_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per write batch: its rows and hour partitions, and how many of them land in hours an
    earlier batch already wrote, which is what an hour-partition overwrite would replace."""
    rows = read_input(spark, data_dir, "purchases").select("batch_no", hour_bucket(F.col(TIME_COL)).alias(BUCKET))
    # A NULL time has its own partition; an empty name can never be a real hour bucket.
    part = F.coalesce(F.col(BUCKET), F.lit(""))
    first = rows.groupBy(part.alias("_part")).agg(F.min("batch_no").alias("_first"))
    tagged = rows.join(first, part == F.col("_part")).withColumn("_late", F.col("batch_no") > F.col("_first"))
    return tagged.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("_part").alias("hour_partitions"),
        F.count(F.when(F.col("_late"), 1)).alias("rows_in_written_hours"),
        F.countDistinct(F.when(F.col("_late"), F.col("_part"))).alias("written_hours_touched"))


def sold_units(purchases: DataFrame) -> DataFrame:
    """Per item, the number of purchases and the latest one; purchases without an item do not count."""
    return purchases.filter(F.col("itemId").isNotNull()).groupBy("itemId").agg(
        F.count(F.lit(1)).alias("units"), F.max(F.struct(TIME_COL, "purchase_id", "itemName")).alias("latest"))


def add_sold_units(stock: DataFrame, sold: DataFrame) -> DataFrame:
    """``stock`` with the units of all batches in ``sold`` added; items it lacks appear under the name of their latest purchase."""
    total = sold.groupBy("itemId").agg(F.sum("units").alias("_units"), F.max("latest").alias("_latest")).withColumnRenamed("itemId", "_id")
    joined = stock.withColumn("_held", F.lit(True)).join(total, F.col("ItemId") == F.col("_id"), "full")
    units = F.when(F.col("_units").isNull(), F.col("NumberSold")).otherwise(F.coalesce("NumberSold", F.lit(0)) + F.col("_units"))
    return joined.select(F.coalesce("ItemId", "_id").alias("ItemId"),
                         F.when(F.col("_held"), F.col("ItemName")).otherwise(F.col("_latest.itemName")).alias("ItemName"),
                         units.cast("bigint").alias("NumberSold"))


def purchases_into_inventory(spark: SparkSession, data_dir: str, batches: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The inventory with every purchase added to its item's units sold, stored after the last batch.

    What each batch sold is kept under its number, so a batch that is merged again counts
    once, and the order of the batches makes no difference.
    """
    root = new_work_dir(spark, "inventory-purchases")
    for b in batches:
        sold_units(_purchases(spark, data_dir, [b])).write.mode("overwrite").parquet(f"{root}/sold/batch_no={b}")
    stock = read_input(spark, data_dir, "stock_items").select("ItemId", "ItemName", "NumberSold")
    add_sold_units(stock, spark.read.parquet(f"{root}/sold")).write.parquet(f"{root}/inventory")
    return spark.read.parquet(f"{root}/inventory")
