"""Jobs over the inventory readings topic: parsing, raw ingestion, refinement and totals.

Every job takes a session and the folder holding the input tables
(``inventory_messages``, ``item_catalog``) and returns a DataFrame.  Jobs that store
a layer write it under a fresh folder of the shared work root and return the stored
table read back, so the result does not recompute the job's lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeops.functions import json_fields as J
from lakeops.functions.readings import compact_date as compact_date_col
from lakeops.functions.readings import hour_of_day, reading_time
from lakeops.operators import relational as R
from lakeops.plans import layers as L
from lakeops.plans.layered_run import LayeredRun, LayerPaths
from lakeops.plans.quarantine import RECOVERED_SCHEMA, replay
from lakeops.session import new_work_dir
from lakeops.sources.small_files import merge_small_files, stored_files
from lakeops.sources.tables import (external_table, partitioned_write, read_input, register_new_partitions, spread,
                                    table_scan)
from lakeops.sources.versioned import VersionedTable

SEED_ITEM = "SPRING_WATER"
SEED_HOUR = 9
# Broker-time cuts of the four message batches.
BATCH_CUTS = ["2025-03-08 00:00:00", "2025-03-15 00:00:00", "2025-03-22 00:00:00"]


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_input(spark, data_dir, "inventory_messages"))


def _allowed(spark: SparkSession, data_dir: str, allowed: DataFrame | list[str] | None) -> DataFrame | list[str]:
    return L.tracked_items(read_input(spark, data_dir, "item_catalog")) if allowed is None else allowed


def _raw(spark, data_dir, allowed=None, before: str | None = None, since: str | None = None) -> DataFrame:
    msgs = L.messages_between(_messages(spark, data_dir), since, before)
    return L.raw_readings(msgs, _allowed(spark, data_dir, allowed))


def _stored_raw(spark, data_dir, name, allowed=None, before=None) -> DataFrame:
    """Raw rows staged once and read back, so multi-pass jobs parse the messages only once."""
    path = new_work_dir(spark, name) + "/raw-staged"
    _raw(spark, data_dir, allowed, before=before).write.mode("overwrite").parquet(path)
    return spark.read.schema(L.BRONZE_SCHEMA).parquet(path)


# ------------------------------------------------------------------ parsing

def parse_inventory_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's payload as the twelve declared reading fields (NULL where the JSON type differs)."""
    return L.parse_readings(_messages(spark, data_dir))


def compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload date and the raw-layer date partition value: the date with '/' removed."""
    obj = F.col("_obj")
    d = J.string_field(obj, "date")
    return L.payload(_messages(spark, data_dir)).select(
        "msg_id", d.alias("payload_date"), compact_date_col(d).alias("date"))


def reading_time_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload time text, its timestamp (NULL unless well formed) and hour of day."""
    ts = J.string_field(F.col("_obj"), "ts")
    parsed = L.payload(_messages(spark, data_dir)).select("msg_id", ts.alias("ts"))
    t = reading_time(F.col("ts"))
    return parsed.select("msg_id", "ts", t.alias("inventory_time"), hour_of_day(t).alias("hour"))


def tracked_item_filter(spark: SparkSession, data_dir: str, allowed: list[str] | None = None) -> DataFrame:
    """Messages whose payload item is exactly an allowed code, with item and quantity."""
    obj = F.col("_obj")
    parsed = J.fields_once(L.payload(_messages(spark, data_dir)),
                           [J.string_field(obj, "item").alias("item"), J.bigint_field(obj, "quantity").alias("quantity")],
                           keep=["msg_id"])
    return L.of_allowed_items(parsed, _allowed(spark, data_dir, allowed)).select("msg_id", "item", "quantity")


# ------------------------------------------------------------------ raw layer

def bronze_batch_ingest(spark: SparkSession, data_dir: str, allowed: list[str] | None = None) -> DataFrame:
    """Write raw-layer rows of all messages, partitioned by date and hour; return the stored rows."""
    path = new_work_dir(spark, "raw-ingest") + "/raw"
    L.ingest_raw(_messages(spark, data_dir), _allowed(spark, data_dir, allowed), path, mode="overwrite")
    return L.read_bronze(spark, path)


def raw_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw table read with its declared schema and column order."""
    path = new_work_dir(spark, "raw-scan") + "/raw"
    L.ingest_raw(_messages(spark, data_dir), _allowed(spark, data_dir, None), path, mode="overwrite")
    return table_scan(spark, path, L.BRONZE_SCHEMA)


def union_raw_batches(spark: SparkSession, data_dir: str, cut: str = BATCH_CUTS[0]) -> DataFrame:
    """Raw rows of the first batch read back from storage, plus later rows as computed, by name."""
    path = new_work_dir(spark, "raw-union") + "/raw"
    partitioned_write(_raw(spark, data_dir, before=cut), path, L.LAYER_PARTITIONS, mode="overwrite")
    # Read back with the declared types (folder names would retype date); the partition
    # columns come back last, so the union must match columns by name.
    stored = spark.read.schema(L.BRONZE_SCHEMA).parquet(path)
    later = _raw(spark, data_dir, since=cut)
    return R.union_by_name(later.select(*L.BRONZE_COLS), stored).select(*L.BRONZE_COLS)


def _quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that give no usable reading, with the first failing check.

    Checks in order: NULL value, malformed (not a JSON object), unknown item (not
    exactly a catalog code), bad time, bad quantity.  Tracked or not does not matter.
    """
    known = read_input(spark, data_dir, "item_catalog").select(F.col("item").alias("_item"), F.lit(True).alias("_known")).distinct()
    msgs = _messages(spark, data_dir)
    obj = F.col("_obj")
    checked = J.fields_once(L.payload(msgs), [
        F.col("value").cast("string").alias("raw_value"), F.col("value").isNull().alias("_null"),
        obj.isNull().alias("_malformed"),
        J.string_field(obj, "item").alias("_item"),
        reading_time(J.string_field(obj, "ts")).alias("_t"),
        J.bigint_field(obj, "quantity").alias("_q")], keep=["msg_id", "broker_time"]).join(known, "_item", "left")
    reason = (F.when(F.col("_null"), "null_value")
               .when(F.col("_malformed"), "malformed")
               .when(F.col("_known").isNull(), "unknown_item")
               .when(F.col("_t").isNull(), "bad_time")
               .when(F.col("_q").isNull(), "bad_quantity"))
    return checked.select("msg_id", reason.alias("reason"), "raw_value", "broker_time").filter(F.col("reason").isNotNull())


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that give no usable reading, with the first failing check; stored and read back."""
    path = new_work_dir(spark, "quarantine") + "/messages"
    _quarantined(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantined_messages_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings recovered from quarantined messages whose item, time or quantity is only written differently."""
    root = new_work_dir(spark, "quarantine-replay")
    messages = _quarantined(spark, data_dir)
    table = VersionedTable(spark, f"{root}/messages", messages.schema)
    table.commit(messages, "quarantine")
    replay(table, read_input(spark, data_dir, "item_catalog"), f"{root}/recovered")
    return table_scan(spark, f"{root}/recovered", RECOVERED_SCHEMA)


def raw_small_files_compaction(spark: SparkSession, data_dir: str, max_rows: int = 5_000_000) -> DataFrame:
    """Merge the small files of a raw table that was written day by day; per partition, its rows and its files before and after."""
    root = new_work_dir(spark, "raw-small-files")
    path, cols = f"{root}/raw", L.LAYER_PARTITIONS
    arrived = L.raw_readings(_messages(spark, data_dir), _allowed(spark, data_dir, None), keep=["broker_time"]).withColumn(
        "_day", F.substring(F.col("broker_time").cast("string"), 1, 10)).drop("broker_time")
    partitioned_write(arrived, f"{root}/arrived", ["_day"])
    arrived = spark.read.schema(arrived.schema).parquet(f"{root}/arrived")
    for day in sorted(r[0] for r in arrived.select("_day").distinct().collect()):
        partitioned_write(arrived.filter(F.col("_day") == day).drop("_day"), path, cols)
    before = stored_files(spark, path, L.BRONZE_SCHEMA, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("files_before"))
    before.write.parquet(f"{root}/files-before")
    merge_small_files(spark, path, L.BRONZE_SCHEMA, cols, max_rows)
    before = spark.read.schema(before.schema).parquet(f"{root}/files-before")
    after = stored_files(spark, path, L.BRONZE_SCHEMA, cols, R.exact_sum("quantity").alias("quantity")).groupBy(*cols).agg(
        F.sum("n_rows").alias("row_count"), F.sum("quantity").try_cast("bigint").alias("total_quantity"), F.count(F.lit(1)).alias("files_after"))
    was = before.select(*[F.col(c).alias("_" + c) for c in cols], "files_before")
    same = F.col("date").eqNullSafe(F.col("_date")) & F.col("hour").eqNullSafe(F.col("_hour"))
    return after.join(was, same).select(*cols, "row_count", "total_quantity", "files_before", "files_after")


def raw_preview_first_n(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` raw rows by item, time and quantity (NULL last), with position."""
    order = [F.col("item").asc(), F.col("inventory_time").asc_nulls_last(), F.col("quantity").asc_nulls_last(),
             F.col("date").asc_nulls_last()]  # date only orders rows tied on the rest, for repeatable output
    top = R.first_n_sorted(_raw(spark, data_dir), order, n)
    return top.select("pos", "item", "inventory_time", "quantity", "date", "hour")


# ------------------------------------------------------------------ raw-layer analytics

def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of quantity and latest reading time per item and date over all raw rows."""
    return L.daily_totals(_raw(spark, data_dir))


def high_water_mark(spark: SparkSession, data_dir: str, cut: str = BATCH_CUTS[0]) -> DataFrame:
    """Latest reading time per item over raw rows of messages before ``cut``."""
    return R.high_water_mark(_raw(spark, data_dir, before=cut), ["item"], "inventory_time")


def rows_after_mark(spark: SparkSession, data_dir: str, cut: str = BATCH_CUTS[0]) -> DataFrame:
    """All raw rows strictly newer than their item's mark (marks from messages before ``cut``)."""
    codes = _allowed(spark, data_dir, None)
    marks = R.high_water_mark(_raw(spark, data_dir, codes, before=cut), ["item"], "inventory_time")
    rows = _raw(spark, data_dir, codes)
    return R.rows_after_mark(rows, marks, ["item"], "inventory_time").select(*L.BRONZE_COLS, "mark_time")


def latest_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest raw reading per item and date; ties go to the greatest quantity."""
    rows = _raw(spark, data_dir).filter(F.col("inventory_time").isNotNull())
    best = R.latest_per_group(rows, ["item", "date"], ["inventory_time", "quantity"], ["hour"])
    return best.select("item", "date", "inventory_time", "quantity", "hour")


def running_sum_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw reading, the quantity of its item-day from the newest reading down to it."""
    rows = _stored_raw(spark, data_dir, "running-sum").filter(F.col("inventory_time").isNotNull())
    rows = rows.select("item", "date", "inventory_time", "quantity")
    return R.running_sum_from_newest(rows, ["item", "date"], "inventory_time", "quantity")


def quantity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row labelled with its item's next reading and the direction of change."""
    return L.quantity_trend(_stored_raw(spark, data_dir, "trend")).select(*L.SILVER_COLS)


# ------------------------------------------------------------------ refined and totals layers

def layered_run(spark: SparkSession, data_dir: str, root: str, kind: type[LayeredRun] = LayeredRun) -> LayeredRun:
    """The run over the stored layers at ``root``, with the items the catalog tracks; nothing is read or written yet."""
    return kind(spark, LayerPaths(root), _allowed(spark, data_dir, None), SEED_ITEM, SEED_HOUR)


def message_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The messages in the four batches they arrive in."""
    msgs = _messages(spark, data_dir)
    return [L.messages_between(msgs, start, end) for start, end in L.batch_bounds(BATCH_CUTS)]


def _run(spark, data_dir, name, batches: int, totals: int | None = None) -> LayeredRun:
    """Run the layers over the first ``batches`` message batches, the totals only over the first ``totals`` of them."""
    run = layered_run(spark, data_dir, new_work_dir(spark, name))
    for number, messages in enumerate(message_batches(spark, data_dir)[:batches], start=1):
        run.ingest(messages)
        run.refresh_refined()
        if totals is None or number <= totals:
            run.refresh_totals()
    return run


def silver_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refined table seeded from the first batch: seed item, seed hour."""
    run = _run(spark, data_dir, "refined-seed", 1, totals=0)
    return L.read_silver(spark, run.paths.silver)


def silver_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refined table after the seed batch and one incremental refresh."""
    run = _run(spark, data_dir, "refined-incremental", 2, totals=0)
    return L.read_silver(spark, run.paths.silver)


def silver_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows one incremental refresh updates or inserts, with the action."""
    return _run(spark, data_dir, "refined-candidates", 2, totals=0).changes(after=(1, 0)).select("action", *L.SILVER_COLS)


def silver_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refined table rebuilt from all raw readings, stored and read back."""
    root = new_work_dir(spark, "refined-rebuild")
    path = f"{root}/refined"
    partitioned_write(L.silver_full_rebuild(_raw(spark, data_dir), f"{root}/readings"), path, L.LAYER_PARTITIONS, mode="overwrite")
    return L.read_silver(spark, path)


def rows_for_new_items(spark: SparkSession, data_dir: str, cut: str = BATCH_CUTS[1]) -> DataFrame:
    """Raw rows before ``cut`` of items the seeded refined table has never seen."""
    seeded = silver_bootstrap(spark, data_dir)
    return R.rows_for_new_keys(_raw(spark, data_dir, before=cut), seeded, ["item"]).select(*L.BRONZE_COLS)


def gold_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of the seed item from the seeded refined table."""
    run = _run(spark, data_dir, "totals-seed", 1)
    return L.read_gold(spark, run.paths.gold)


def gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals after the seed batch and one incremental refresh."""
    run = _run(spark, data_dir, "totals-incremental", 2)
    return L.read_gold(spark, run.paths.gold)


def _seed_and_refined(spark, data_dir, name):
    """Seeded totals G and refined table S after one refresh, both stored."""
    run = _run(spark, data_dir, name, 2, totals=1)
    return run, L.read_gold(spark, run.paths.gold), L.read_silver(spark, run.paths.silver)


def join_prior_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each refined reading paired with every older stored total of its item."""
    _, gold, silver = _seed_and_refined(spark, data_dir, "prior-pairs")
    return L.prior_total_pairs(gold, silver)


def gold_add_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals refreshed by the original rule (prior total plus the day's newest readings)."""
    run, gold, silver = _seed_and_refined(spark, data_dir, "totals-add-latest")
    changed = L.add_latest_totals(gold, silver)
    path = f"{run.paths.root}/totals-add-latest"
    partitioned_write(L.upsert_totals(gold, changed), path, L.GOLD_PARTITIONS, mode="overwrite")
    return L.read_gold(spark, path)


def gold_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """True daily totals from the fully rebuilt refined table, stored and read back."""
    silver = silver_full_rebuild(spark, data_dir)
    path = new_work_dir(spark, "totals-rebuild") + "/totals"
    partitioned_write(L.daily_totals(silver), path, L.GOLD_PARTITIONS, mode="overwrite")
    return L.read_gold(spark, path)


def _layered(spark, data_dir, name="layered") -> LayeredRun:
    return _run(spark, data_dir, name, len(BATCH_CUTS) + 1)


def layered_inventory_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final totals after raw, refined and totals layers ran over all four batches."""
    run = _layered(spark, data_dir)
    return L.read_gold(spark, run.paths.gold)


def layered_run_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and day, the layers' final state when every step is a run of its own and two go wrong.

    Batch 2 is ingested twice and batch 3 is never refined; the refresh after batch 4
    catches up from what is stored.
    """
    root, batches = new_work_dir(spark, "layered-restarts"), message_batches(spark, data_dir)
    for number, refined in ((1, True), (2, False), (2, True), (3, False), (4, True)):
        layered_run(spark, data_dir, root).ingest(batches[number - 1], number)
        if refined:
            layered_run(spark, data_dir, root).update()
    paths, keys = LayerPaths(root), ["item", "date"]
    raw = L.read_bronze(spark, paths.bronze).groupBy(*keys).agg(F.count(F.lit(1)).alias("raw_readings"))
    refined = L.read_silver(spark, paths.silver).groupBy(*keys).agg(F.count(F.lit(1)).alias("refined_readings"))
    totals = L.read_gold(spark, paths.gold)
    rows = (raw.unionByName(refined, allowMissingColumns=True)
               .unionByName(totals.select(*keys, "total_quantity", "last_updated_at"), allowMissingColumns=True))
    return rows.groupBy(*keys).agg(
        F.coalesce(F.max("raw_readings"), F.lit(0)).alias("raw_readings"),
        F.coalesce(F.max("refined_readings"), F.lit(0)).alias("refined_readings"),
        F.max("total_quantity").alias("total_quantity"), F.max("last_updated_at").alias("last_updated_at"))


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored totals next to recomputed ones, after the last batch was refined but its totals were not refreshed."""
    return _run(spark, data_dir, "totals-behind", len(BATCH_CUTS) + 1, totals=len(BATCH_CUTS)).reconcile_totals()


def late_readings_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that merging the late readings into the refined table inserts and updates; the totals follow."""
    return _layered(spark, data_dir, "layered-backfill").backfill().select("action", *L.SILVER_COLS)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the raw, refined and totals tables after the layered run."""
    run = _layered(spark, data_dir, "layered-counts")
    counts = [("raw", L.read_bronze(spark, run.paths.bronze)), ("refined", L.read_silver(spark, run.paths.silver)),
              ("totals", L.read_gold(spark, run.paths.gold))]
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
             for name, df in counts]
    out = R.union_by_name(*parts)
    return out.withColumn("is_empty", F.col("row_count") == 0)


def gold_external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layered run's totals files exposed as a named table partitioned by date."""
    run = _layered(spark, data_dir, "layered-external")
    name = "totals_" + run.paths.root.rsplit("-", 1)[-1]
    stored = spark.read.parquet(run.paths.gold)
    data_cols = [f for f in stored.schema.fields if f.name != "date"]
    schema = StructType(data_cols + [StructField("date", StringType())])
    external_table(spark, name, schema, ["date"], run.paths.gold)
    register_new_partitions(spark, name)
    return spark.table(name)


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings the batch-by-batch refinement never admits, with their batch and blocking mark."""
    run = _layered(spark, data_dir, "layered-late")
    rows = L.raw_readings(_messages(spark, data_dir), run.allowed, keep=["broker_time"])
    readings = (rows.filter(F.col("inventory_time").isNotNull())
                .groupBy("item", "inventory_time")
                .agg(F.max("quantity").alias("quantity"), F.min("broker_time").alias("_first")))
    refined = L.read_silver(spark, run.paths.silver).select("item", "inventory_time")
    late = readings.join(refined, ["item", "inventory_time"], "left_anti")
    late = late.withColumn("batch_no", L.batch_number(F.col("_first"), BATCH_CUTS))
    marks = run.marks_table().select("item", F.col("batch_no").alias("_judged"), "mark_time")
    judged = late.withColumn("_judged", F.greatest(F.col("batch_no"), F.lit(2)))
    out = judged.join(marks, ["item", "_judged"], "left")
    return out.select("item", "inventory_time", "quantity", "batch_no", "mark_time")


def refined_rebuild_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, how far the batch-by-batch refined table is from a full rebuild.

    Counts the readings of each table, the readings the incremental runs never admitted
    (at or before their item's mark when they arrived) and the quantity they carry, so
    a team can judge whether a periodic full rebuild is due.
    """
    run = _layered(spark, data_dir, "layered-drift")
    full = L.silver_full_rebuild(_raw(spark, data_dir, run.allowed), f"{run.paths.root}/readings")
    incremental = L.read_silver(spark, run.paths.silver)
    tagged = (full.select("item", "inventory_time", "quantity", F.lit(1).alias("_full"), F.lit(0).alias("_inc"))
              .unionByName(incremental.select("item", "inventory_time", F.lit(None).cast("bigint").alias("quantity"),
                                              F.lit(0).alias("_full"), F.lit(1).alias("_inc"))))
    per_reading = tagged.groupBy("item", "inventory_time").agg(
        F.max("_full").alias("_full"), F.max("_inc").alias("_inc"), F.max("quantity").alias("quantity"))
    missing = (F.col("_full") == 1) & (F.col("_inc") == 0)
    return per_reading.groupBy("item").agg(
        F.sum("_full").cast("bigint").alias("rebuilt_readings"),
        F.sum("_inc").cast("bigint").alias("incremental_readings"),
        F.count(F.when(missing, 1)).cast("bigint").alias("missing_readings"),
        F.sum(F.when(missing, F.col("quantity"))).cast("bigint").alias("missing_quantity"))


def refined_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and day of the rebuilt refined table: readings, rises, drops, unchanged steps
    and the day's quantity range, the daily view read next to the totals."""
    refined = L.silver_full_rebuild(_raw(spark, data_dir), new_work_dir(spark, "refined-summary") + "/readings")
    label = F.col("quantity_rise_or_drop")
    return refined.groupBy("item", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(label == "rise", 1)).alias("rises"),
        F.count(F.when(label == "drop", 1)).alias("drops"),
        F.count(F.when(label == "no_change", 1)).alias("unchanged"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"))
