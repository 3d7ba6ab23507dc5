"""Inputs at the edge of what tables accept.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from lakeops.functions import json_fields as J
from lakeops.operators.relational import totals_per_group
from lakeops.plans.purchase_jobs import purchases_into_inventory
from lakeops.plans.stock_jobs import append_merge_schema
from lakeops.plans.trip_jobs import (LOG_SCHEMA, TripTable, pick_keys_to_delete, trips_delete_keys, trips_path_fares_by_commit,
                                     trips_record_history)


def test_object_with_repeated_field_name_is_accepted(spark):
    df = J.with_parsed_object(spark.createDataFrame([('{"a": 1, "b": 2, "a": 3}',)], "value string"), "value")
    assert df.select(J.bigint_field(F.col("_obj"), "a"), J.bigint_field(F.col("_obj"), "b")).first()[:] == (3, 2)


def test_total_beyond_64_bits_is_null_and_spoils_no_other_group(spark):
    top = (1 << 63) - 1
    rows = spark.createDataFrame([("a", top, 1), ("a", 1, 2), ("b", top, 1), ("b", 5, 2), ("b", -5, 3)], "item string, q bigint, t int")
    got = {r.item: r.total_quantity for r in totals_per_group(rows, ["item"], "q", "t").collect()}
    assert got == {"a": None, "b": top}


def test_glob_without_match_gives_no_rows(spark, tmp_path):
    table = TripTable(spark, str(tmp_path / "trips"))
    row = {"write_id": 1, "operation": "insert", "uuid": "u", "ts": 1.0, "commit_time": "20250301000000"}
    rows = [row | {"partitionpath": p} for p in ("north/x_y/z", "north/xay/z", "short")]
    table.write_commits(spark.createDataFrame([tuple(r.get(c) for c in LOG_SCHEMA.fieldNames()) for r in rows], LOG_SCHEMA))
    table.compact()
    found = {g: sorted(r.partitionpath for r in table.glob(g).collect()) for g in ("south/*/*", "north/*/*", "north/x_y/*")}
    assert found == {"south/*/*": [], "north/*/*": ["north/x_y/z", "north/xay/z"], "north/x_y/*": ["north/x_y/z"]}


def test_new_field_with_a_space_and_null_name(spark, tmp_path):
    spark.createDataFrame([(1, "Pen", 2)], "ItemId bigint, ItemName string, NumberSold int").write.parquet(f"{tmp_path}/stock_items.parquet")
    records = ['{"ItemId": 2, "ItemName": "Cap", "unit price": 1.5}', '{"ItemId": 3, "ItemName": null}', '{"ItemId": 4}']
    (spark.createDataFrame([(i, 1, r) for i, r in enumerate(records)], "record_id bigint, batch_no int, record string")
          .write.parquet(f"{tmp_path}/inventory_batches.parquet"))
    got = append_merge_schema(spark, str(tmp_path))
    assert got.columns == ["ItemId", "ItemName", "NumberSold", "Sold", "Discount", "unit price"]
    assert sorted((r[0], r[1], r[5]) for r in got.collect()) == [(1, "Pen", None), (2, "Cap", 1.5), (4, None, None)]


def test_new_fields_of_any_name_are_added(spark, tmp_path):
    spark.createDataFrame([(1, "Pen", 2)], "ItemId bigint, ItemName string, NumberSold int").write.parquet(f"{tmp_path}/stock_items.parquet")
    records = ['{"ItemId": 2, "a.b": 1, "it\'s": "x", "back`tick": 2.5}', '{"ItemId": 3, "Note": "first"}', '{"ItemId": 4, "note": "second", "sold": 7}']
    (spark.createDataFrame([(i, 1, r) for i, r in enumerate(records)], "record_id bigint, batch_no int, record string")
          .write.parquet(f"{tmp_path}/inventory_batches.parquet"))
    got = append_merge_schema(spark, str(tmp_path))
    assert set(got.columns[5:]) == {"a.b", "it's", "back`tick", "Note"}
    rows = {r.ItemId: r for r in got.collect()}
    assert (rows[2]["a.b"], rows[2]["it's"], rows[2]["back`tick"]) == (1, "x", 2.5)
    assert (rows[3].Note, rows[4].Note, rows[4].Sold, rows[1].Note) == ("first", "second", 7, None)


def test_jobs_on_an_empty_trip_log(spark, tmp_path):
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(f"{tmp_path}/trip_commits.parquet")
    for job in (trips_delete_keys, pick_keys_to_delete, trips_record_history, trips_path_fares_by_commit):
        assert job(spark, str(tmp_path)).count() == 0


def test_purchases_count_once_in_any_order(spark, tmp_path):
    at = datetime(2030, 1, 1)
    bought = [(1, 1, "pen", at, 1), (2, 1, "pen", None, 2), (3, 9, "old_cap", at, 1), (4, 9, "new_cap", at, 2), (5, 9, None, None, 3), (6, None, "lost", at, 1)]
    spark.createDataFrame(bought, "purchase_id bigint, itemId bigint, itemName string, itemPruchasedAtTime timestamp_ntz, batch_no int"
                          ).write.parquet(f"{tmp_path}/purchases.parquet")
    spark.createDataFrame([(1, "Pen", None), (2, "Ink", None)], "ItemId bigint, ItemName string, NumberSold int").write.parquet(f"{tmp_path}/stock_items.parquet")
    for batches in ((1, 2, 3), (3, 1, 2, 1, 3)):
        got = {r.ItemId: (r.ItemName, r.NumberSold) for r in purchases_into_inventory(spark, str(tmp_path), batches).collect()}
        assert got == {1: ("Pen", 2), 2: ("Ink", None), 9: ("new_cap", 3)}
