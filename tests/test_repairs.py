"""Repairs of stored tables: purge, withdrawal, replay and the merge of small files, also when repeated or stopped."""

from __future__ import annotations

import os
import shutil
from collections import Counter

from pyspark.sql import functions as F

from lakeops.plans import quarantine, reading_jobs, stock_jobs, trip_jobs
from lakeops.sources import small_files
from lakeops.sources.schemas import declared
from lakeops.sources.small_files import merge_small_files, stored_files
from lakeops.sources.tables import table_scan
from lakeops.sources.versioned import VersionedTable

LOG = "write_id bigint, commit_time string, operation string, uuid string, partitionpath string, ts double, fare double"


def _trips(spark, path):
    """Made up: a and b are deleted in the end, c comes back after its delete; commit 2 holds only images of a."""
    rows = [(1, "1", "insert", "a", "x/y/z", 1.0, 5.0), (2, "1", "insert", "b", "x/y/z", 1.0, 6.0), (3, "1", "insert", "c", "x/y/z", 1.0, 7.0),
            (4, "2", "upsert", "a", "x/y/z", 2.0, 8.0), (5, "3", "delete", "a", "x/y/z", 3.0, None), (6, "3", "delete", "b", "x/y/z", 3.0, None),
            (7, "3", "delete", "c", "x/y/z", 3.0, None), (8, "4", "upsert", "c", "x/y/z", 4.0, 9.0)]
    table = trip_jobs.TripTable(spark, str(path))
    log = spark.createDataFrame(rows, LOG)
    table.write_commits(log.select(*[F.col(f.name) if f.name in log.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                     for f in trip_jobs.LOG_SCHEMA]))
    return table


def test_purge_leaves_no_image_of_deleted_trips_in_any_version(spark, tmp_path):
    table = _trips(spark, tmp_path)
    assert {r.uuid for r in table.state("2").collect()} == {"a", "b", "c"}
    table.purge_deleted()
    assert sorted(r.write_id for r in table.log().collect()) == [3, 5, 6, 7, 8]
    assert [(r.uuid, r.fare) for r in table.state("2").collect()] == [("c", 7.0)]
    assert [(r.uuid, r.fare) for r in table.state().collect()] == [("c", 9.0)]
    table.purge_deleted()
    assert table.log().count() == 5


def test_named_file_holds_the_trip_at_the_named_position(spark, small_dir):
    table = trip_jobs._loaded(spark, small_dir, "trips-located")
    snapshot = table.compact()
    located = table.locations().collect()
    assert len(located) == snapshot.count() > 0
    assert located == table.locations().collect()
    files = {}
    for folder, _, names in os.walk(table.snapshot_path):
        for name in names:
            if name.endswith(".parquet"):
                rows = spark.read.parquet(os.path.join(folder, name)).select("uuid", "partitionpath").coalesce(1).collect()
                files[rows[0].partitionpath, name] = [r.uuid for r in rows]
                assert len({r.partitionpath for r in rows}) == 1
    for r in located:
        assert files[r.partitionpath, r.file_name][r.row_index] == r.uuid


def test_batch_withdrawn_twice_changes_the_table_once(spark, small_dir):
    table, typed = stock_jobs._merged_batches(spark, small_dir, "inventory-withdrawn")
    merged = table.version
    assert stock_jobs.withdraw_batch(table, typed, 3).count() > 0
    without = VersionedTable(spark, f"{table.path}-without", stock_jobs.INVENTORY_SCHEMA)
    without.commit(table.as_of(0), "create")
    for b in (1, 2, 4, 5, 6, 7, 8):
        without.commit(stock_jobs._upsert(without.current(), typed.filter(F.col("batch_no") == b)), "merge")
    assert Counter(table.current().collect()) == Counter(without.current().collect())
    assert stock_jobs.withdraw_batch(table, typed, 3).count() == 0
    assert table.version == merged + 1


def test_replay_moves_each_message_once_also_after_a_stop(spark, small_dir, tmp_path, monkeypatch):
    messages = reading_jobs._quarantined(spark, small_dir)
    catalog = spark.read.parquet(f"{small_dir}/item_catalog.parquet")
    table = VersionedTable(spark, str(tmp_path / "quarantine"), messages.schema)
    table.commit(messages, "quarantine")
    listed = table.current().count()
    with monkeypatch.context() as stop:  # the readings are written, but the run ends before they leave the quarantine
        stop.setattr(VersionedTable, "commit", lambda *a: None)
        quarantine.replay(table, catalog, str(tmp_path / "readings"))
    for _ in range(2):
        quarantine.replay(table, catalog, str(tmp_path / "readings"))
        readings = table_scan(spark, str(tmp_path / "readings"), quarantine.RECOVERED_SCHEMA)
        assert readings.count() == readings.select("msg_id").distinct().count() > 0
        assert table.current().count() == listed - readings.count()
        assert table.version == 1


def test_ambiguous_codes_fractions_and_impossible_times_stay_in_quarantine(spark):
    catalog = spark.createDataFrame([("TEA",), ("Oat",), ("OAT",)], "item string")
    made_up = ['{"item": " tea ", "ts": "05/03/2025 10:00:00", "quantity": "-7"}',
               '{"item": "oat", "ts": "2025-03-05 10:00:00", "quantity": 1}',
               '{"item": "Oat", "ts": "2025-03-05 10:00:00", "quantity": "1"}',
               '{"item": "TEA", "ts": "31/02/2025 10:00:00", "quantity": 1}',
               '{"item": "TEA", "ts": "2025-03-05 10:00:00", "quantity": 1.5}',
               '{"item": "TEA", "ts": "2025-03-05 10:00:00", "quantity": "99999999999999999999"}']
    rows = spark.createDataFrame([(i, "bad_time", t) for i, t in enumerate(made_up)], "msg_id bigint, reason string, raw_value string")
    got = quarantine.recovered_readings(rows, catalog).select("msg_id", "item", "hour", "quantity").collect()
    assert sorted(map(tuple, got)) == [(0, "TEA", 10, -7), (2, "Oat", 10, 1)]


def test_small_files_are_merged_without_changing_a_row(spark, tmp_path):
    schema, path = declared("id bigint, day string"), str(tmp_path / "table")
    rows = spark.range(60).select("id", F.when(F.col("id") < 45, "a").when(F.col("id") < 55, "b").alias("day"))
    for part in range(3):
        rows.filter(F.col("id") % 3 == part).coalesce(1).write.mode("append").partitionBy("day").parquet(path)

    def sizes():
        found = {}
        for f in stored_files(spark, path, schema, ["day"]).collect():
            found.setdefault(f.day, []).append(f.n_rows)
        return {day: sorted(n) for day, n in found.items()}

    def files():
        return {r.file for r in stored_files(spark, path, schema, ["day"]).collect()}

    before = Counter(table_scan(spark, path, schema).collect())
    merge_small_files(spark, path, schema, ["day"], 20)
    assert sizes() == {"a": [15, 15, 15], "b": [10], None: [5]}  # a needs three files anyway
    merge_small_files(spark, path, schema, ["day"], 40)
    assert sizes() == {"a": [5, 40], "b": [10], None: [5]}
    assert Counter(table_scan(spark, path, schema).collect()) == before
    merged = files()
    merge_small_files(spark, path, schema, ["day"], 40)
    assert files() == merged


def test_a_task_of_a_merge_gets_few_rows_however_large_the_table(spark, tmp_path, monkeypatch):
    schema, path = declared("id bigint, day int"), str(tmp_path / "table")
    rows = spark.range(400).select("id", (F.col("id") % 40).cast("int").alias("day"))
    rows.repartition(3).write.partitionBy("day").parquet(path)
    monkeypatch.setattr(small_files, "TASK_ROWS", 50)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        merge_small_files(spark, path, schema, ["day"], 20)
        tasks = Counter()
        for f in stored_files(spark, path, schema, ["day"]).collect():
            tasks[f.file.rsplit("/part-", 1)[1][:5]] += f.n_rows  # a file's name begins with the number of its task
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert sum(tasks.values()) == 400 and max(tasks.values()) <= 50 + 20
    assert Counter(table_scan(spark, path, schema).collect()) == Counter(rows.collect())


def test_merge_goes_on_where_it_stopped_while_replacing_files(spark, tmp_path):
    schema, path = declared("id bigint, day string"), str(tmp_path / "table")
    rows = spark.range(40).select("id", (F.col("id") % 2).cast("string").alias("day"))
    rows.repartition(4).write.partitionBy("day").parquet(path)
    rows.coalesce(1).write.partitionBy("day").parquet(f"{path}-merged")  # as left by a run that stopped
    shutil.rmtree(f"{path}/day=1")
    merge_small_files(spark, path, schema, ["day"], 100)
    assert Counter(table_scan(spark, path, schema).collect()) == Counter(rows.collect())
    assert stored_files(spark, path, schema, ["day"]).count() == 2
    assert table_scan(spark, f"{path}-merged", schema).count() == 0
