"""Operators checked against brute-force Python on small rows built here, odd rows included."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lakeops.operators import keyed as K
from lakeops.operators import mutate as M
from lakeops.operators.relational import latest_per_group, running_sum_from_newest, sort_with_position
from lakeops.operators.sequence import next_in_order

BASE = datetime(2025, 3, 1, 9, 0, 0)


def _readings(n=400, seed=7):
    """Made-up readings with NULL times, NULL quantities, NULL dates, ties and a hot item."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        item = rnd.choice(["A", "A", "A", "B", "C"])  # "A" is a hot item
        t = None if rnd.random() < 0.1 else BASE + timedelta(seconds=rnd.randrange(0, 400))
        q = None if rnd.random() < 0.1 else rnd.randrange(0, 5)
        d = None if rnd.random() < 0.05 else (t or BASE).strftime("%Y%m%d")
        rows.append((i, item, t, q, d))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id long, item string, inventory_time timestamp_ntz, quantity long, date string")


def _key(v):
    return (v is not None, v if v is not None else 0)


def test_next_in_order_matches_sorted_lead(spark):
    rows = _readings()
    got = next_in_order(_frame(spark, rows), ["item"], "inventory_time", "quantity", "nxt", bucket_unit="minute")
    got = Counter((r.item, r.inventory_time, r.quantity, r.nxt) for r in got.collect())
    want = Counter()
    for item in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == item), key=lambda r: (_key(r[2]), _key(r[3])))
        for a, b in zip(ordered, ordered[1:] + [None]):
            want[(item, a[2], a[3], b[3] if b else None)] += 1
    assert got == want


def test_running_sum_from_newest_matches_brute_force(spark):
    rows = [r for r in _readings() if r[2] is not None]
    df = _frame(spark, rows).select("item", "date", "inventory_time", "quantity")
    got = Counter(tuple(r) for r in running_sum_from_newest(df, ["item", "date"], "inventory_time", "quantity").collect())
    want = Counter()
    for _, item, t, q, d in rows:
        group = [r for r in rows if r[1] == item and r[4] == d]
        later = [r[3] for r in group if r[2] >= t and r[3] is not None]
        want[(item, d, t, q, sum(later) if later else None, max(r[2] for r in group))] += 1
    assert got == want


def test_latest_per_group_prefers_time_then_quantity(spark):
    rows = [r for r in _readings() if r[2] is not None]
    df = _frame(spark, rows)
    got = {(r.item, r.date): (r.inventory_time, r.quantity) for r in
           latest_per_group(df, ["item", "date"], ["inventory_time", "quantity"], []).collect()}
    want = {}
    for _, item, t, q, d in rows:
        cur = want.get((item, d))
        if cur is None or (t, _key(q)) > (cur[0], _key(cur[1])):
            want[(item, d)] = (t, q)
    assert got == want


def test_sort_with_position_is_a_total_order(spark):
    rows = [(i, None if i % 7 == 0 else f"n{i % 5}", i % 3) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, name string, x int")
    got = [(r.pos, r.id) for r in sort_with_position(df, [F.col("name").asc_nulls_first(), F.col("id")]).collect()]
    want = sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0]))
    assert sorted(got) == [(i + 1, r[0]) for i, r in enumerate(want)]


def test_merge_upsert_null_keys_and_duplicate_targets(spark):
    target = spark.createDataFrame([(1, "a", 1), (1, "a2", 2), (2, "b", 3), (None, "n", 4)],
                                   "ItemId long, ItemName string, NumberSold int")
    source = spark.createDataFrame([(1, "A", 10), (3, "C", 30), (None, "N", 40)],
                                   "ItemId long, ItemName string, NumberSold int")
    got = Counter(tuple(r) for r in M.merge_upsert(target, source, ["ItemId"], ["ItemName", "NumberSold"]).collect())
    assert got == Counter([(1, "A", 10), (1, "A", 10), (2, "b", 3), (None, "n", 4), (3, "C", 30), (None, "N", 40)])


def test_merge_update_changed_is_null_safe(spark):
    target = spark.createDataFrame([(1, "a", None), (2, "b", 5), (3, "c", 6)], "ItemId long, ItemName string, NumberSold int")
    source = spark.createDataFrame([(1, "A", 1), (2, "B", 5), (4, "D", 9)], "ItemId long, ItemName string, NumberSold int")
    changed = ~F.col("_t_NumberSold").eqNullSafe(F.col("_s_NumberSold"))
    got = {tuple(r) for r in M.merge_update_changed(target, source, ["ItemId"], changed, ["ItemName", "NumberSold"],
                                                      flag="changed").collect()}
    assert got == {(1, "A", 1, True), (2, "b", 5, False), (3, "c", 6, False)}


def test_update_and_delete_treat_null_predicate_as_false(spark):
    t = spark.createDataFrame([(1, "Pen", 5), (2, None, 3), (3, "Pen ", None), (4, "Pen", None)],
                              "ItemId long, ItemName string, NumberSold int")
    upd = M.update_where(t, F.col("ItemName") == "Pen", {"NumberSold": F.col("NumberSold") - 1})
    assert {tuple(r) for r in upd.collect()} == {(1, "Pen", 4), (2, None, 3), (3, "Pen ", None), (4, "Pen", None)}
    kept = M.delete_where(t, F.col("ItemName") == "Pen")
    assert {r.ItemId for r in kept.collect()} == {2, 3}


def _replay(log, upto=None):
    """Commit-by-commit replay: the definition the aggregate must equal."""
    state = {}
    for c in sorted({r[1] for r in log if upto is None or r[1] <= upto}):
        rows = [r for r in log if r[1] == c and r[3] is not None and r[4] is not None]
        winners = {}
        for r in rows:
            k = (r[3], r[4])
            w = winners.get(k)
            if w is None or (_key(r[5]), r[0]) > (_key(w[5]), w[0]):
                winners[k] = r
        for k, r in winners.items():
            if r[2] == "delete":
                state.pop(k, None)
            else:
                state[k] = (r[5], r[6], c)
    return state


def test_keyed_state_equals_commit_replay(spark):
    rnd = random.Random(3)
    log = []
    for w in range(300):
        c = f"2025030{1 + w // 60}000000"
        op = "delete" if rnd.random() < 0.15 else "upsert"
        u = None if rnd.random() < 0.03 else f"u{rnd.randrange(30)}"
        p = None if rnd.random() < 0.03 else rnd.choice(["n/a/x", "n/b/y", "s/a/z"])
        ts = None if rnd.random() < 0.1 else float(rnd.randrange(5))
        fare = None if op == "delete" else float(rnd.randrange(-5, 50))
        log.append((w, c, op, u, p, ts, fare))
    df = spark.createDataFrame(log, "write_id long, commit_time string, operation string, uuid string, "
                                    "partitionpath string, ts double, fare double")
    for upto in [None, "20250302000000", "20250304000000"]:
        got = {(r.uuid, r.partitionpath): (r.ts, r.fare, r._commit_time) for r in
               K.state_as_of(df, ["uuid", "partitionpath"], "commit_time", "ts", "write_id", "operation",
                             ["ts", "fare"], upto=upto).collect()}
        assert got == _replay(log, upto)


def test_record_checks_and_inferred_fields(spark):
    from lakeops.operators import records as RC
    # Change records made up for the test: renamed, extra, mistyped, mixed-case and broken ones.
    rows = [(1, 1, '{"ItemId": 1, "ItemName": "Pen", "NumberSold": 3}'),
            (2, 1, '{"itemid": 2, "itemname": "Ink", "Sold": 4}'),
            (3, 2, '{"ItemId": 3, "ItemName": "Clip", "NumberSold": "12", "Discount": 0.5}'),
            (4, 2, '  {"ItemName": "Tape", "NumberSold": null, "Discount": 1}\n'),
            (5, 2, '{"ItemId": 5, "ItemName": "Cut'),
            (6, 2, '{"ItemId": 6.0, "ItemName": "Glue", "NumberSold": 99999999999}')]
    df = spark.createDataFrame(rows, "record_id long, batch_no int, record string")
    p = RC.parsed(df)
    reasons = {r.record_id: r.reason for r in
               p.select("record_id", RC.validation_reason(p["_obj"], p["_members"]).alias("reason")).collect()}
    assert reasons == {1: None, 2: "unknown_field", 3: "unknown_field", 4: "unknown_field", 5: "malformed", 6: "bad_type"}
    typed = {r.record_id: (r.ItemId, r.ItemName, r.NumberSold) for r in RC.typed_records(df, ["record_id"]).collect()}
    assert typed == {1: (1, "Pen", 3), 2: (None, None, None), 3: (3, "Clip", None), 4: (None, "Tape", None),
                     6: (None, "Glue", None)}
    assert RC.extra_field_types(df, RC.KNOWN_NAMES, ["batch_no", "record_id"]) == [("Sold", "bigint"),
                                                                                  ("Discount", "double")]
    assert RC.inferred_fields(df, ["batch_no", "record_id"])[:3] == [("ItemId", "double"), ("ItemName", "string"),
                                                                    ("NumberSold", "string")]


def test_refreshed_totals_equal_totals_over_all_rows(spark):
    from lakeops.plans import layers as L
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        item = rnd.choice(["A", "A", "B", "C"])
        t = BASE + timedelta(minutes=rnd.randrange(0, 3 * 24 * 60))
        d = None if rnd.random() < 0.05 else t.strftime("%Y%m%d")
        rows.append((d, t.hour, t, None if rnd.random() < 0.1 else rnd.randrange(0, 9), item))
    silver = spark.createDataFrame(rows, "date string, hour int, inventory_time timestamp_ntz, quantity long, "
                                         "item string")
    marks = {"A": BASE + timedelta(days=1), "B": BASE + timedelta(days=2), "C": BASE}
    older = spark.createDataFrame([r for r in rows if r[2] <= marks[r[4]]], silver.schema)
    gold = spark.createDataFrame(L.daily_totals(older).collect(), L.GOLD_SCHEMA)
    refreshed = L.upsert_totals(gold, L.refresh_totals(gold, silver))
    want = {(r.item, r.date): (r.total_quantity, r.last_updated_at) for r in L.daily_totals(silver).collect()}
    got = {(r.item, r.date): (r.total_quantity, r.last_updated_at) for r in refreshed.collect()}
    assert got == want
    again = L.upsert_totals(refreshed, L.refresh_totals(refreshed, silver))
    assert {(r.item, r.date): (r.total_quantity, r.last_updated_at) for r in again.collect()} == want


def test_keyed_state_ignores_a_repeated_last_commit(spark):
    rnd = random.Random(5)
    log = [(w, f"c{w // 50}", "delete" if rnd.random() < 0.2 else "upsert", f"u{rnd.randrange(20)}", "p/q/r",
            float(rnd.randrange(4)), float(rnd.randrange(30))) for w in range(200)]
    schema = ("write_id long, commit_time string, operation string, uuid string, partitionpath string, "
              "ts double, fare double")
    last = [r for r in log if r[1] == "c3"]

    def state(rows):
        df = spark.createDataFrame(rows, schema)
        return {tuple(r) for r in K.state_as_of(df, ["uuid", "partitionpath"], "commit_time", "ts", "write_id",
                                                "operation", ["ts", "fare"]).collect()}

    assert state(log + last) == state(log)
