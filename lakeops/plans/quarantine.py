"""Recovering readings from quarantined messages that only write a field differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.functions import json_fields as J
from lakeops.functions.readings import compact_date, hour_of_day, reading_time
from lakeops.sources.schemas import declared
from lakeops.sources.tables import partitioned_write, table_or_empty
from lakeops.sources.versioned import VersionedTable

REPAIRABLE = ["unknown_item", "bad_time", "bad_quantity"]
RECOVERED_SCHEMA = declared("msg_id bigint, date string, hour int, inventory_time timestamp_ntz, quantity bigint, item string")


def loose_time(text: Column) -> Column:
    """A reading time, also one written ``dd/MM/yyyy HH:mm:ss``."""
    return reading_time(F.regexp_replace(text, r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})\z", "$3-$2-$1 $4"))


def loose_quantity(value: Column) -> Column:
    """A JSON integer, also one written as a string of digits."""
    text = J.as_string(value)
    return F.coalesce(J.as_bigint(value), F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint")))


def _plain(code: Column) -> Column:
    return F.lower(F.trim(code))


def recovered_readings(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings of quarantined ``messages`` whose item, time and quantity can all be read.

    An item is a catalog code; failing that, the only code that equals it apart from letter case and
    surrounding spaces.
    """
    codes = catalog.select("item").dropna().distinct()
    exact = codes.select(F.col("item").alias("_written"), F.col("item").alias("_exact"))
    only = (codes.groupBy(_plain(F.col("item")).alias("_plain")).agg(F.min("item").alias("_only"), F.count(F.lit(1)).alias("n"))
                 .filter("n = 1").drop("n"))
    obj = F.col("_obj")
    read = J.fields_once(J.with_parsed_object(messages.filter(F.col("reason").isin(REPAIRABLE)), "raw_value"), [
        J.string_field(obj, "item").alias("_written"), compact_date(J.string_field(obj, "date")).alias("date"),
        loose_time(J.string_field(obj, "ts")).alias("inventory_time"),
        loose_quantity(J.field(obj, "quantity")).alias("quantity")], keep=["msg_id"])
    read = read.filter("inventory_time IS NOT NULL AND quantity IS NOT NULL").withColumn("_plain", _plain(F.col("_written")))
    found = read.join(exact, "_written", "left").join(only, "_plain", "left").withColumn("item", F.coalesce("_exact", "_only"))
    return found.filter("item IS NOT NULL").withColumn("hour", hour_of_day(F.col("inventory_time"))).select(*RECOVERED_SCHEMA.fieldNames())


def replay(quarantine: VersionedTable, catalog: DataFrame, path: str) -> None:
    """Move what can be recovered from the quarantine table to the readings stored at ``path``.

    Readings are written first and then taken out of the quarantine.  A replay that stopped in between, or
    one repeated later, writes no reading twice.
    """
    spark = quarantine.spark
    had = table_or_empty(spark, path, RECOVERED_SCHEMA).select("msg_id")
    partitioned_write(recovered_readings(quarantine.current(), catalog).join(had, "msg_id", "left_anti"), path, ["date", "hour"])
    recovered = table_or_empty(spark, path, RECOVERED_SCHEMA).select("msg_id")
    if not quarantine.current().join(recovered, "msg_id", "left_semi").isEmpty():
        quarantine.commit(quarantine.current().join(recovered, "msg_id", "left_anti"), "replay")
