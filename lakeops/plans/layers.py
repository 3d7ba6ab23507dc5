"""The layered inventory tables: raw readings, refined trends and daily totals.

Raw ("bronze") rows come from JSON reading messages of tracked items and are stored
partitioned by ``date`` and ``hour``.  The refined ("silver") table labels each
reading with the next reading of its item; it is seeded from one item at one hour of
day and then extended batch by batch with readings newer than each item's high-water
mark.  The totals ("gold") table holds per item and day the sum of quantities and the
latest reading time, upserted by ``(item, date)``.

All functions here take and return DataFrames; ``layered_run`` stores their results step by step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeops.functions import json_fields as J
from lakeops.functions.readings import compact_date, hour_of_day, next_or_own, reading_time, rise_or_drop
from lakeops.operators.relational import exact_sum, latest_per_group, top_row_per_key, totals_per_group
from lakeops.operators.sequence import next_in_order
from lakeops.sources.schemas import declared
from lakeops.sources.tables import partitioned_write, table_scan

# The twelve declared, nullable fields of a reading message, in declared order.
READING_FIELDS = [("close", "double"), ("date", "string"), ("day", "string"), ("high", "double"),
                  ("key", "string"), ("low", "double"), ("month", "string"), ("open", "double"),
                  ("item", "string"), ("ts", "string"), ("quantity", "bigint"), ("year", "bigint")]

BRONZE_SCHEMA = declared(
    "date string, hour int, inventory_time timestamp_ntz, quantity bigint, item string")
TREND_COLS = ["next_quantity", "quantity_difference", "quantity_rise_or_drop"]
SILVER_SCHEMA = declared(
    "date string, hour int, inventory_time timestamp_ntz, quantity bigint, item string, "
    "next_quantity bigint, quantity_difference bigint, quantity_rise_or_drop string")
GOLD_SCHEMA = declared(
    "item string, date string, total_quantity bigint, last_updated_at timestamp_ntz")
BRONZE_COLS = BRONZE_SCHEMA.fieldNames()
SILVER_COLS = SILVER_SCHEMA.fieldNames()
GOLD_COLS = GOLD_SCHEMA.fieldNames()
LAYER_PARTITIONS = ["date", "hour"]
GOLD_PARTITIONS = ["date"]
GOLD_KEYS = ["item", "date"]

def timestamp(text: str) -> Column:
    """A literal timestamp without zone."""
    return F.lit(text).cast("timestamp_ntz")


def tracked_items(catalog: DataFrame) -> DataFrame:
    """Codes of catalog items marked tracked: the default allow-list."""
    return catalog.filter(F.col("tracked")).select("item").distinct()


def of_allowed_items(rows: DataFrame, allowed: DataFrame | list[str]) -> DataFrame:
    """Rows whose ``item`` is exactly one of the codes in a list or in a column ``item``; NULL never is."""
    if isinstance(allowed, DataFrame):
        return rows.join(allowed.select("item"), "item", "left_semi")
    return rows.filter(F.col("item").isin(list(allowed)))


# ---------------------------------------------------------------- messages and raw rows

def payload(messages: DataFrame) -> DataFrame:
    """Messages with ``_obj``: the value parsed once as a JSON object (NULL otherwise)."""
    return J.with_parsed_object(messages, "value")


def parse_readings(messages: DataFrame) -> DataFrame:
    """``msg_id`` and the twelve declared reading fields, each NULL unless its JSON type fits."""
    return payload(messages).select("msg_id", *J.typed_fields(F.col("_obj"), READING_FIELDS))


def raw_readings(messages: DataFrame, allowed: DataFrame | list[str], keep: list[str] = ()) -> DataFrame:
    """Raw-layer rows of messages whose payload item is exactly an allowed code.

    ``date`` is the payload date without '/', ``inventory_time`` the payload time
    (NULL unless well formed), ``hour`` its hour of day and ``quantity`` the payload
    integer.  Redelivered messages stay separate rows.  ``keep`` carries message
    columns along (for example ``broker_time``).
    """
    obj = F.col("_obj")
    fields = J.fields_once(payload(messages), [
        J.string_field(obj, "item").alias("item"),
        J.string_field(obj, "date").alias("_date"),
        J.string_field(obj, "ts").alias("_ts"),
        J.bigint_field(obj, "quantity").alias("quantity")], keep=list(keep))
    chosen = of_allowed_items(fields, allowed)
    t = reading_time(F.col("_ts"))
    return chosen.select(
        *keep,
        compact_date(F.col("_date")).alias("date"),
        hour_of_day(t).alias("hour"),
        t.alias("inventory_time"),
        F.col("quantity"),
        F.col("item"))


def ingest_raw(messages: DataFrame, allowed: DataFrame | list[str], bronze_path: str, mode: str = "append") -> None:
    """Write raw-layer rows of ``messages`` to the raw table, partitioned by date and hour."""
    partitioned_write(raw_readings(messages, allowed), bronze_path, LAYER_PARTITIONS, mode=mode)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return table_scan(spark, path, BRONZE_SCHEMA)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return table_scan(spark, path, SILVER_SCHEMA)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return table_scan(spark, path, GOLD_SCHEMA)


# ---------------------------------------------------------------- trend

def quantity_trend(rows: DataFrame) -> DataFrame:
    """Label each row with the next reading of its item and the sign of the change.

    Rows are ordered per item by time then quantity, NULL first, across dates.
    ``next_quantity`` is the following row's quantity or the row's own when there is
    none or it is NULL; ``quantity_difference`` is quantity minus next; the label is
    'rise' above zero, 'no_change' at zero and 'drop' otherwise.
    """
    with_next = next_in_order(rows, ["item"], "inventory_time", "quantity", "_next")
    nxt = next_or_own(F.col("_next"), F.col("quantity"))
    diff = F.try_subtract(F.col("quantity"), nxt)  # NULL rather than a failed job on 64-bit overflow
    return with_next.select(*rows.columns, nxt.alias("next_quantity"), diff.alias("quantity_difference"),
                            rise_or_drop(diff).alias("quantity_rise_or_drop"))


def distinct_readings(rows: DataFrame) -> DataFrame:
    """One row per (item, inventory_time), NULL times dropped: greatest quantity
    (NULL lowest), then smallest date (NULL last)."""
    return top_row_per_key(rows.filter(F.col("inventory_time").isNotNull()), ["item", "inventory_time"],
                           [F.col("quantity").desc_nulls_last(), F.col("date").asc_nulls_last()])


# ---------------------------------------------------------------- refined layer

def silver_bootstrap(raw: DataFrame, seed_item: str, seed_hour: int) -> DataFrame:
    """Seed rows: the seed item at the seed hour only, deduplicated, then the trend."""
    seeded = raw.filter((F.col("item") == seed_item) & (F.col("hour") == seed_hour))
    return quantity_trend(distinct_readings(seeded)).select(*SILVER_COLS)


def silver_full_rebuild(raw: DataFrame, staging: str) -> DataFrame:
    """The refined table rebuilt from every raw reading at once.

    The distinct readings are stored at ``staging`` first, since the trend reads them twice.
    """
    distinct_readings(raw).write.parquet(staging)
    return quantity_trend(raw.sparkSession.read.schema(BRONZE_SCHEMA).parquet(staging)).select(*SILVER_COLS)


def admitted_rows(marks: DataFrame, raw: DataFrame) -> DataFrame:
    """Raw readings an incremental refresh admits, one per (item, inventory_time).

    ``marks`` holds the latest refined time ``mark_time`` per ``item``.  Newer rows are
    admitted, and every row of an item without a mark.
    """
    candidates = raw.filter(F.col("inventory_time").isNotNull()).join(marks.select("item", "mark_time"), ["item"], "left")
    newer = candidates.filter(F.col("mark_time").isNull() | (F.col("inventory_time") > F.col("mark_time")))
    return distinct_readings(newer.select(*BRONZE_COLS))


def silver_changes(last: DataFrame, admitted: DataFrame) -> DataFrame:
    """What an incremental refresh must update and insert, with ``action``.

    Only ``last``, the former last refined row of each item, and the admitted rows are windowed
    again; a former last row is an update when its next quantity changed (NULL-safe).
    """
    candidates = (last.select(*BRONZE_COLS, F.col("next_quantity").alias("_old_next"), F.lit(True).alias("_prior"))
                  .unionByName(admitted.select(*BRONZE_COLS, F.lit(None).cast("bigint").alias("_old_next"),
                                               F.lit(False).alias("_prior"))))
    trended = quantity_trend(candidates)
    action = (F.when(~F.col("_prior"), F.lit("insert"))
               .when(~F.col("next_quantity").eqNullSafe(F.col("_old_next")), F.lit("update")))
    return trended.select(action.alias("action"), *SILVER_COLS).filter(F.col("action").isNotNull())


def last_rows(former: DataFrame, inserted: DataFrame) -> DataFrame:
    """The latest refined row of each item after a refresh, from those before it and the inserted rows.

    ``mark_time`` is the item's latest time before the refresh, NULL for a new item.
    """
    rows = (former.select(*SILVER_COLS, F.col("inventory_time").alias("mark_time"))
                  .unionByName(inserted.select(*SILVER_COLS, F.lit(None).cast("timestamp_ntz").alias("mark_time"))))
    latest = F.struct("inventory_time", *[c for c in SILVER_COLS if c not in ("item", "inventory_time")])
    found = rows.groupBy("item").agg(F.max(latest).alias("last"), F.max("mark_time").alias("mark_time"))
    return found.select("item", "last.*", "mark_time").select(*SILVER_COLS, "mark_time")


def preferred_late_readings(refined: DataFrame, late: DataFrame) -> DataFrame:
    """Late readings that the refined table lacks or should hold in place of its own.

    One per item and time, by the rule of ``distinct_readings``.  ``held`` tells whether the table
    has a row of that item and time, and ``former_date`` is that row's date, else the reading's.
    """
    key = ["item", "inventory_time"]
    stored = refined.select(*BRONZE_COLS).join(late.select(*key).distinct(), key, "left_semi").select(*BRONZE_COLS)
    best = distinct_readings(late.select(*BRONZE_COLS).union(stored)).select(*BRONZE_COLS).subtract(stored)
    joined = best.join(stored.select(*key, F.col("date").alias("_date"), F.lit(True).alias("_held")), key, "left")
    return joined.select(*BRONZE_COLS, F.coalesce("_held", F.lit(False)).alias("held"),
                         F.when(F.col("_held"), F.col("_date")).otherwise(F.col("date")).alias("former_date"))


def late_repairs(refined: DataFrame, late: DataFrame) -> DataFrame:
    """What the refined table must insert and update once ``late`` readings belong to it.

    ``late`` comes from ``preferred_late_readings``.  Besides these rows, the row before each
    changes, since its next quantity does.  Only hours that receive a reading are labelled again,
    together with the nearest refined rows outside them, so no item is ordered as a whole.
    """
    hour = F.substring(F.col("inventory_time").cast("string"), 1, 13).alias("_hour")
    rows = refined.select(*SILVER_COLS, hour)
    touched = late.select("item", hour).distinct().withColumn("_touched", F.lit(True))
    row = F.struct("inventory_time", *[c for c in SILVER_COLS if c not in ("item", "inventory_time")])
    edges = rows.groupBy("item", "_hour").agg(F.min(row).alias("_first"), F.max(row).alias("_last")).join(
        touched, ["item", "_hour"], "full")
    outside = F.col("_touched").isNull()

    def nearest(order: Column, edge: str) -> DataFrame:
        earlier = Window.partitionBy("item").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        found = edges.withColumn("_near", F.last(F.when(outside, F.col(edge)), ignorenulls=True).over(earlier))
        return found.filter(F.col("_touched") & F.col("_near").isNotNull()).select("item", "_near.*").select(*SILVER_COLS)

    # The row before an hour may change; the one after it only lends its quantity.
    around = (nearest(F.col("_hour"), "_last").withColumn("_kept", F.lit(True))
              .union(nearest(F.col("_hour").desc(), "_first").withColumn("_kept", F.lit(False))))
    around = around.groupBy(*SILVER_COLS).agg(F.max("_kept").alias("_kept"))
    inside = rows.join(touched, ["item", "_hour"], "left_semi").join(late, ["item", "inventory_time"], "left_anti")
    former = [F.col(c).alias("_old_" + c) for c in TREND_COLS]
    stored = inside.select(*SILVER_COLS, F.lit(True).alias("_kept")).union(around).select(
        *BRONZE_COLS, "_kept", *former, F.lit("update").alias("action"), F.lit(False).alias("_late"), F.col("date").alias("former_date"))
    new = late.select(*BRONZE_COLS, F.lit(True).alias("_kept"), F.when(F.col("held"), "update").otherwise("insert").alias("action"),
                      F.lit(True).alias("_late"), "former_date")
    labelled = quantity_trend(stored.unionByName(new, allowMissingColumns=True))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col("_old_" + c)) for c in TREND_COLS])
    return labelled.filter(F.col("_kept") & (F.col("_late") | ~same)).select("action", *SILVER_COLS, "former_date")


# ---------------------------------------------------------------- totals layer

def daily_totals(rows: DataFrame) -> DataFrame:
    """Sum of quantity and latest time per item and date (NULL date is a group)."""
    return totals_per_group(rows, GOLD_KEYS, "quantity", "inventory_time").select(*GOLD_COLS)


def refresh_totals(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Changed and new total rows after adding refined readings newer than each group's time.

    A stored group (item, date) with latest time L gains the quantities of its rows
    newer than L; a group absent from the totals is summed from scratch.
    """
    g = gold.select(F.col("item").alias("_g_item"), F.col("date").alias("_g_date"),
                    F.col("total_quantity").alias("_g_total"), F.col("last_updated_at").alias("_g_last"),
                    F.lit(True).alias("_in_g"))
    on = (F.col("item") == F.col("_g_item")) & F.col("date").eqNullSafe(F.col("_g_date"))
    joined = silver.select("item", "date", "quantity", "inventory_time").join(g, on, "left")
    fresh = joined.filter(F.col("_in_g").isNull() | (F.col("inventory_time") > F.col("_g_last")))
    agg = fresh.groupBy("item", "date").agg(
        exact_sum("quantity").alias("_add"), F.max("inventory_time").alias("_last"),
        F.max("_in_g").alias("_in_g"), F.max("_g_total").alias("_g_total"), F.max("_g_last").alias("_g_last"))
    both_null = F.col("_g_total").isNull() & F.col("_add").isNull()
    total = F.when(~F.coalesce(F.col("_in_g"), F.lit(False)), F.col("_add")).when(both_null, F.lit(None)).otherwise(
        F.coalesce(F.col("_g_total"), F.lit(0)) + F.coalesce(F.col("_add"), F.lit(0)))
    return agg.select("item", "date", total.try_cast("bigint").alias("total_quantity"),
                      F.greatest(F.col("_g_last"), F.col("_last")).alias("last_updated_at"))


def prior_total_pairs(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Each refined reading paired with every stored total of its item that it is newer than.

    Dates are ignored, so the fan-out per reading is at most the item's number of stored days.
    """
    g = gold.select(F.col("item").alias("_g_item"), F.col("date").alias("gold_date"), "total_quantity", "last_updated_at")
    s = silver.select("item", "date", "inventory_time", "quantity")
    on = (F.col("item") == F.col("_g_item")) & (F.col("inventory_time") > F.col("last_updated_at"))
    return s.join(g, on, "inner").select("item", "date", "inventory_time", "quantity", "gold_date",
                                         "total_quantity", "last_updated_at")


def add_latest_totals(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """The original incremental rule: a prior total of the item plus the day's newest readings.

    A refined reading pairs with every stored total of its item (any day) older than it.
    Per (item, reading date) the newest paired time t wins; the quantities at t count
    once per stored total older than t and are added to the total of the newest such
    stored row (then the greatest total).  Items without stored totals get true daily
    totals.  The pairs are never materialised: t comes from a partial aggregate over the
    readings newer than the item's oldest stored time, and the per-day winners (one row
    per item and day) are matched against the stored totals, both tables as small as
    the calendar.
    """
    g = gold.select(F.col("item").alias("_g_item"), F.col("total_quantity").alias("_g_total"),
                    F.col("last_updated_at").alias("_g_last"))
    oldest = g.groupBy("_g_item").agg(F.min("_g_last").alias("_oldest"))
    paired = silver.join(oldest, F.col("item") == F.col("_g_item"), "inner").filter(
        F.col("inventory_time") > F.col("_oldest"))
    per_time = paired.groupBy("item", "date", "inventory_time").agg(F.sum("quantity").alias("_sum"))
    newest = latest_per_group(per_time, ["item", "date"], ["inventory_time"], ["_sum"])
    older = newest.join(g, (F.col("item") == F.col("_g_item")) & (F.col("_g_last") < F.col("inventory_time")))
    chosen = older.groupBy("item", "date", "inventory_time").agg(
        F.first("_sum").alias("_sum"), F.count(F.lit(1)).alias("_pairs"),
        F.max(F.struct("_g_last", "_g_total")).alias("_chosen"))
    known = chosen.select("item", "date",
                          (F.col("_chosen._g_total") + F.col("_sum") * F.col("_pairs")).cast("bigint")
                          .alias("total_quantity"),
                          F.col("inventory_time").alias("last_updated_at"))
    fresh_items = daily_totals(silver.join(gold.select("item").distinct(), ["item"], "left_anti"))
    return known.unionByName(fresh_items)


def upsert_totals(gold: DataFrame, changed: DataFrame) -> DataFrame:
    """Totals with ``changed`` rows replacing stored rows of the same (item, date), each of which either side holds once."""
    rows = gold.select(*GOLD_COLS, F.lit(0).alias("_new")).unionByName(changed.select(*GOLD_COLS, F.lit(1).alias("_new")))
    held = rows.groupBy(*GOLD_KEYS).agg(F.max(F.struct("_new", "total_quantity", "last_updated_at")).alias("_row"))
    return held.select(*GOLD_KEYS, "_row.total_quantity", "_row.last_updated_at")


def reconciled_totals(stored: DataFrame, refined: DataFrame) -> DataFrame:
    """Stored daily totals next to those recomputed from the refined table, one row per item and day of either.

    ``status`` is 'missing' for a group that only the refined table has, 'extra' for one that
    only the stored totals have, 'match' if total and time agree, else 'wrong'.  NULL equals NULL.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*GOLD_KEYS, F.struct("total_quantity", "last_updated_at").alias(name))

    both = side(stored, "s").unionByName(side(daily_totals(refined), "r"), allowMissingColumns=True)
    held = both.groupBy(*GOLD_KEYS).agg(F.max("s").alias("s"), F.max("r").alias("r"))
    status = (F.when(F.col("s").isNull(), "missing").when(F.col("r").isNull(), "extra")
               .when(F.col("s").eqNullSafe(F.col("r")), "match").otherwise("wrong"))
    return held.select(
        *GOLD_KEYS, F.col("s.total_quantity").alias("stored_total"), F.col("r.total_quantity").alias("recomputed_total"),
        F.try_subtract("r.total_quantity", "s.total_quantity").alias("difference"),
        F.col("s.last_updated_at").alias("stored_updated_at"), F.col("r.last_updated_at").alias("recomputed_updated_at"),
        status.alias("status"))


# ---------------------------------------------------------------- message batches

def batch_bounds(cuts: list[str]) -> list[tuple[str | None, str | None]]:
    """Half-open broker-time ranges of the batches cut at ``cuts``."""
    edges = [None, *cuts, None]
    return list(zip(edges[:-1], edges[1:]))


def messages_between(messages: DataFrame, start: str | None, end: str | None,
                     time_col: str = "broker_time") -> DataFrame:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time_col) >= timestamp(start))
    if end is not None:
        cond = cond & (F.col(time_col) < timestamp(end))
    return messages.filter(cond)


def batch_number(time: Column, cuts: list[str]) -> Column:
    """1-based batch of a broker time for batches cut at ``cuts``."""
    out = F.lit(len(cuts) + 1)
    for i, cut in reversed(list(enumerate(cuts, start=1))):
        out = F.when(time < timestamp(cut), F.lit(i)).otherwise(out)
    return out.cast("int")
