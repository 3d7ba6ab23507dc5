"""End-to-end scenarios on small hand-built inputs: the layered pipeline, versioned inventory,
keyed trips and strict message parsing."""

from __future__ import annotations

import json
import random
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lakeops.operators import keyed as K
from lakeops.operators import mutate as M
from lakeops.operators.schema import SchemaMismatch, merge_schema
from lakeops.plans import layers as L
from lakeops.plans.layered_run import LayeredRun, LayerPaths
from lakeops.sources.schemas import declared
from lakeops.sources.versioned import VersionedTable

MSG = "msg_id long, value binary, broker_time timestamp_ntz"


def _msgs(spark, batch, rows, start_id):
    out = []
    for i, row in enumerate(rows):
        if row is None:
            payload = b'{"date": "2031/05/30", "item": "OATS", "qua'  # cut-off text, made up for the test
        else:
            day, item, hhmm, q = row
            payload = json.dumps({"date": day.replace("-", "/"), "ts": f"{day} {hhmm}:00", "item": item,
                                  "quantity": q}).encode()
        out.append((start_id + i, payload, datetime(2030, 1, 1, batch)))
    return spark.createDataFrame(out, MSG)


# Readings made up for the test: four batches of two items plus one not on the allow-list.
BATCHES = [
    [("2031-05-30", "OATS", "08:30", 5), ("2031-05-30", "OATS", "09:00", 10), ("2031-05-30", "OATS", "09:30", 7),
     ("2031-05-30", "OATS", "10:00", 9), ("2031-05-30", "PLUMS", "09:15", 3), ("2031-05-30", "NAILS", "09:20", 99),
     None],
    [("2031-05-30", "OATS", "10:30", 12), ("2031-05-30", "PLUMS", "10:45", 4), ("2031-05-30", "OATS", "09:10", 1)],
    [("2031-05-31", "OATS", "09:00", 2), ("2031-05-31", "OATS", "09:30", 6)],
    [("2031-05-31", "OATS", "10:00", 4)],
]


@pytest.fixture()
def layered(spark):
    root = tempfile.mkdtemp(prefix="lakeops-layers-")
    return LayeredRun(spark, LayerPaths(root), ["OATS", "PLUMS"], "OATS", 9)


def _totals(spark, path):
    return {(r.item, r.date): r.total_quantity for r in L.read_gold(spark, path).collect()}


def test_layered_run_true_totals_and_refined_rows(spark, layered):
    run = layered
    expected_totals = [{("OATS", "20310530"): 17},
                       {("OATS", "20310530"): 38, ("PLUMS", "20310530"): 7},
                       {("OATS", "20310530"): 38, ("PLUMS", "20310530"): 7, ("OATS", "20310531"): 8},
                       {("OATS", "20310530"): 38, ("PLUMS", "20310530"): 7, ("OATS", "20310531"): 12}]
    for b, rows in enumerate(BATCHES):
        run.run_batch(_msgs(spark, b + 1, rows, 100 * b))
        assert _totals(spark, run.paths.gold) == expected_totals[b]
        if b == 1:
            silver = {(r.item, r.inventory_time.strftime("%H:%M")): (r.quantity, r.next_quantity, r.quantity_difference,
                                                                      r.quantity_rise_or_drop)
                      for r in L.read_silver(spark, run.paths.silver).collect()}
            assert silver == {("PLUMS", "09:15"): (3, 4, -1, "drop"), ("PLUMS", "10:45"): (4, 4, 0, "no_change"),
                              ("OATS", "09:00"): (10, 7, 3, "rise"), ("OATS", "09:30"): (7, 9, -2, "drop"),
                              ("OATS", "10:00"): (9, 12, -3, "drop"), ("OATS", "10:30"): (12, 12, 0, "no_change")}
    assert L.read_bronze(spark, run.paths.bronze).count() == 11
    # Running the last refresh again with no new messages changes nothing.
    run.update()
    assert _totals(spark, run.paths.gold) == expected_totals[-1]


def test_separate_runs_catch_up_and_ignore_a_repeated_ingest(spark, layered):
    for b, rows in enumerate(BATCHES):
        for _ in range(2):  # each step knows only the stored tables; every ingest is repeated
            LayeredRun(spark, layered.paths, layered.allowed, "OATS", 9).ingest(_msgs(spark, b + 1, rows, 100 * b), b + 1)
        if b != 2:  # this refresh is missed
            LayeredRun(spark, layered.paths, layered.allowed, "OATS", 9).update()
    assert L.read_bronze(spark, layered.paths.bronze).count() == 11
    assert _totals(spark, layered.paths.gold) == {("OATS", "20310530"): 38, ("PLUMS", "20310530"): 7, ("OATS", "20310531"): 12}


def test_reopened_inventory_keeps_its_versions(spark):
    path = tempfile.mkdtemp(prefix="lakeops-inv-")
    VersionedTable(spark, path, INV).commit(spark.createDataFrame([(1, "Pen", 3)], INV), "create")
    again = VersionedTable(spark, path, INV)
    assert again.commit(spark.createDataFrame([(2, "Ink", 4)], INV), "overwrite") == 1
    assert [[r.ItemId for r in again.as_of(v).collect()] for v in (0, 1)] == [[1], [2]]


def test_original_totals_rule(spark, layered):
    run = layered
    run.run_batch(_msgs(spark, 1, BATCHES[0], 0))
    gold = L.read_gold(spark, run.paths.gold).collect()
    gold = spark.createDataFrame(gold, L.GOLD_SCHEMA)
    seen = []
    for b in (1, 2, 3, None):
        if b is not None:
            run.ingest(_msgs(spark, b + 1, BATCHES[b], 100 * b))
            run.refresh_refined()
        silver = L.read_silver(spark, run.paths.silver)
        gold = spark.createDataFrame(L.upsert_totals(gold, L.add_latest_totals(gold, silver)).collect(), L.GOLD_SCHEMA)
        seen.append({(r.item, r.date): r.total_quantity for r in gold.collect()})
    assert [s[("OATS", "20310530")] for s in seen] == [29, 29, 29, 29]
    assert [s.get(("OATS", "20310531")) for s in seen] == [None, 35, 43, 33]
    assert seen[0][("PLUMS", "20310530")] == 7


def test_message_fields_are_typed_strictly(spark):
    # Payloads made up for the test: wrong JSON types, escapes, padding and broken text.
    payloads = [
        '{"item": "OATS", "quantity": 5, "close": 1, "ts": "2025-03-01 10:00:00"}',
        '{"item": 5, "quantity": "5", "close": "1.5"}',
        '{"quantity": 5.0, "ts": "2025-03-01T10:00:00.123456"}',
        '{"quantity": 99999999999999999999, "ts": "01/03/2025"}',
        '  {"item": "\\u00c9X", "quantity": -3, "ts": "2025-02-30 10:00:00"}\n',
        '{"item": "OATS", "quan',
        '[1, 2]',
        None,
    ]
    df = spark.createDataFrame([(i, p.encode() if p else None, datetime(2025, 3, 1)) for i, p in enumerate(payloads)], MSG)
    got = {r.msg_id: r for r in L.parse_readings(df).collect()}
    assert (got[0].item, got[0].quantity, got[0].close) == ("OATS", 5, 1.0)
    assert (got[1].item, got[1].quantity, got[1].close) == (None, None, None)
    assert got[2].quantity is None and got[3].quantity is None
    assert (got[4].item, got[4].quantity) == ("ÉX", -3)
    assert all(getattr(got[i], f) is None for i in (5, 6, 7) for f in ("item", "quantity", "ts"))
    raw = {r.quantity: r for r in L.raw_readings(df, ["OATS", "ÉX"]).collect()}
    assert raw[5].inventory_time == datetime(2025, 3, 1, 10) and raw[5].hour == 10
    assert raw[-3].inventory_time is None and raw[-3].hour is None


INV = declared("ItemId bigint, ItemName string, NumberSold int")


def test_versions_of_an_inventory(spark):
    # Garden tools made up for the test.
    path = tempfile.mkdtemp(prefix="lakeops-inv-")
    t = VersionedTable(spark, path, INV)
    t.commit(spark.createDataFrame([(70, "Rake", 11), (71, "Hose", None), (72, "Spade", 31), (73, "Rake", 2)], INV), "create")
    t.commit(M.delete_where(t.current(), F.col("NumberSold") > 30), "delete")
    t.append(spark.createDataFrame([(80, "Sieve", 0)], INV))
    t.append(spark.createDataFrame([(70, "Rake", 1)], INV))  # no key check
    t.commit(M.merge_upsert(t.current().filter("NumberSold IS NULL OR NumberSold <> 1"),
                            spark.createDataFrame([(71, "Long hose", 4), (90, "Gloves", 8)], INV), ["ItemId"], ["ItemName", "NumberSold"]), "merge")
    t.commit(M.update_where(t.current(), F.col("ItemName") == "Rake", {"NumberSold": (F.col("NumberSold") + 5).cast("int")}), "update")
    want = [{(70, "Rake", 11), (71, "Hose", None), (72, "Spade", 31), (73, "Rake", 2)},
            {(70, "Rake", 11), (71, "Hose", None), (73, "Rake", 2)}]
    want += [want[1] | {(80, "Sieve", 0)}, want[1] | {(80, "Sieve", 0), (70, "Rake", 1)}]
    want += [{(70, "Rake", 11), (71, "Long hose", 4), (73, "Rake", 2), (80, "Sieve", 0), (90, "Gloves", 8)}]
    want += [{(70, "Rake", 16), (71, "Long hose", 4), (73, "Rake", 7), (80, "Sieve", 0), (90, "Gloves", 8)}]
    again = VersionedTable(spark, path, INV)
    assert [set(map(tuple, again.as_of(v).collect())) for v in range(6)] == want
    assert [tuple(r) for r in again.history().orderBy("version").collect()] == [
        (v, op, len(rows)) for v, (op, rows) in enumerate(zip(["create", "delete", "append", "append", "merge", "update"], want, strict=True))]
    assert spark.read.parquet(f"{path}/data/_version=3").count() == 1  # an append stores its own rows only


def test_keyed_trips_incremental_reads(spark):
    log = [(1, "c1", "insert", "a", "p", 1.0, 10.0), (2, "c1", "insert", "a", "p", 2.0, 25.0),
           (3, "c1", "insert", "b", "p", 5.0, 30.0), (4, "c1", "insert", "c", "q", 1.0, 15.0),
           (5, "c2", "upsert", "b", "p", 3.0, 18.0), (6, "c2", "upsert", "a", "q", 1.0, 40.0),
           (7, "c3", "upsert", "c", "q", 2.0, 22.0),
           (8, "c4", "delete", "a", "p", None, None), (9, "c4", "delete", "b", "p", None, None)]
    df = spark.createDataFrame(log, "write_id long, commit_time string, operation string, uuid string, "
                                    "partitionpath string, ts double, fare double")

    def state(upto=None):
        return K.state_as_of(df, ["uuid", "partitionpath"], "commit_time", "ts", "write_id", "operation",
                             ["ts", "fare"], upto=upto)

    assert {(r.uuid, r.partitionpath, r.fare) for r in state("c3").collect()} == {
        ("a", "p", 25.0), ("a", "q", 40.0), ("b", "p", 18.0), ("c", "q", 22.0)}
    assert [r.commit_time for r in K.commit_listing(state("c3")).collect()] == ["c1", "c2", "c3"]
    assert {(r.uuid, r.fare) for r in K.incremental_pull(state("c3"), "c2").collect()} == {("c", 22.0)}
    as_of_c2 = K.incremental_pull(state("c2"), "000").filter(F.col("fare") > 20.0)
    assert {(r.uuid, r.partitionpath, r.fare) for r in as_of_c2.collect()} == {("a", "p", 25.0), ("a", "q", 40.0)}
    assert [r.commit_time for r in K.commit_listing(state()).collect()] == ["c2", "c3"]


def test_versioned_table_refuses_mistyped_or_unknown_columns(spark):
    t = VersionedTable(spark, tempfile.mkdtemp(prefix="lakeops-inv-"), INV)
    t.commit(spark.createDataFrame([(70, "Rake", 11)], INV), "create")
    with pytest.raises(SchemaMismatch):
        t.append(spark.createDataFrame([(71, "Hose", "many")], "ItemId bigint, ItemName string, NumberSold string"))
    coloured = spark.createDataFrame([(71, "Hose", "green")], "itemid bigint, ItemName string, `Colour.main` string")
    with pytest.raises(SchemaMismatch):
        t.append(coloured)
    assert t.version == 0 and t.current().count() == 1
    t.evolve(merge_schema(INV, coloured))
    t.append(coloured)
    assert {tuple(r) for r in t.current().collect()} == {(70, "Rake", 11, None), (71, "Hose", None, "green")}
    t.append(spark.createDataFrame([(72, "Spade", 31)], "ItemId int, ItemName string, NumberSold int"))
    assert t.current().schema["ItemId"].dataType.simpleString() == "bigint"


def test_record_history_and_group_totals_agree_with_the_state_after_every_commit(spark):
    rng = random.Random(4)
    log = [(i, f"c{rng.randint(0, 9)}", rng.choice(["upsert", "upsert", "delete"]), rng.choice(["a", "b", "c", None]), rng.choice("pq"),
            rng.choice([None, 1.0, 2.0]), rng.choice([None, -0.1, 0.2, 1e15])) for i in range(120)]
    df = spark.createDataFrame(log, "write_id long, commit_time string, operation string, uuid string, partitionpath string, ts double, fare double")
    keys = ["uuid", "partitionpath"]
    won = K.winners_per_commit(df, keys, "commit_time", "ts", "write_id", ["operation", "fare"])
    history = K.record_history(won, keys, "commit_time", "operation")
    changes = K.group_changes(won, keys, "partitionpath", "commit_time", "operation", "fare").collect()
    for c in sorted({r[1] for r in log}):
        state = K.state_as_of(df, keys, "commit_time", "ts", "write_id", "operation", ["ts", "fare"], upto=c).collect()
        assert sorted((r.uuid, r.partitionpath, str(r.fare), r.valid_from) for r in K.valid_at(history, c).collect()) == sorted(
            (r.uuid, r.partitionpath, str(r.fare), r._commit_time) for r in state)
        for path in "pq":
            live = [r.fare for r in state if r.partitionpath == path]
            so_far = [r for r in changes if r.partitionpath == path and r.commit_time <= c]
            assert sum(r.records for r in so_far) == len(live) and sum(r.valued for r in so_far) == len([f for f in live if f is not None])
            assert float(sum(r.value for r in so_far)) == pytest.approx(sum(f for f in live if f is not None), abs=1e-9)
        recent = K.state_as_of(df, keys, "commit_time", "ts", "write_id", "operation", ["ts", "fare"], after=c).collect()
        full = K.state_as_of(df, keys, "commit_time", "ts", "write_id", "operation", ["ts", "fare"]).collect()
        assert sorted(map(str, recent)) == sorted(str(r) for r in full if r._commit_time > c)
