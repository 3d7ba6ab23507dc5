"""Jobs whose rows are not fully fixed, checked by what is fixed about them."""

from __future__ import annotations

from collections import Counter

from conftest import duck_rows, norm
from jobs import job

TREND_SQL = r"""
WITH msg AS (
    SELECT CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS o
    FROM inventory_messages
), f AS (
    SELECT CASE WHEN json_type(o, '$.item') = 'VARCHAR' THEN json_extract_string(o, '$.item') END AS item,
           CASE WHEN json_type(o, '$.ts') = 'VARCHAR' THEN json_extract_string(o, '$.ts') END AS ts,
           CASE WHEN json_type(o, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(o, '$.quantity') AS BIGINT) END AS quantity
    FROM msg
), r AS (
    SELECT item, quantity,
           CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(replace(ts, 'T', ' ') AS TIMESTAMP) END AS inventory_time
    FROM f WHERE item IN (SELECT item FROM item_catalog WHERE tracked)
), t AS (
    SELECT *, coalesce(lead(quantity) OVER (PARTITION BY item ORDER BY inventory_time NULLS FIRST, quantity NULLS FIRST),
                       quantity) AS next_quantity
    FROM r
)
SELECT item, inventory_time, quantity, next_quantity, quantity - next_quantity,
       CASE WHEN quantity - next_quantity > 0 THEN 'rise' WHEN quantity - next_quantity = 0 THEN 'no_change'
            ELSE 'drop' END
FROM t
"""


def test_quantity_trend_matches_lead_up_to_tied_rows(spark, small_dir):
    got = job("quantity_trend")(spark, small_dir).select(
        "item", "inventory_time", "quantity", "next_quantity", "quantity_difference", "quantity_rise_or_drop")
    got = Counter(tuple(norm(x) for x in r) for r in got.collect())
    want, _ = duck_rows(TREND_SQL, small_dir)
    assert got == Counter(want)


def test_stamped_rows_carry_their_commit(spark, small_dir):
    stamped = job("stamp_commit_metadata")(spark, small_dir).collect()
    live = {(r.uuid, r.partitionpath): r for r in job("trips_keyed_upsert")(spark, small_dir).collect()}
    assert len(stamped) == len(live)
    seqnos = Counter((r._commit_time, r._commit_seqno) for r in stamped)
    assert max(seqnos.values()) == 1
    for r in stamped:
        assert r._commit_seqno.startswith(r._commit_time + "_")
        row = live[(r._record_key, r._partition_path)]
        assert (row._commit_time, row.rider, row.driver, norm(row.fare)) == (r._commit_time, r.rider, r.driver,
                                                                           norm(r.fare))


def test_json_records_round_trip(spark, small_dir):
    got = job("json_records_scan")(spark, small_dir)
    well_formed, _ = duck_rows("SELECT record_id FROM inventory_batches "
                               "WHERE json_valid(record) AND json_type(record) = 'OBJECT'", small_dir)
    rows = got.collect()
    assert sorted(r.record_id for r in rows) == sorted(r[0] for r in well_formed)
    ids, _ = duck_rows("SELECT record_id, TRY_CAST(json_extract_string(record, '$.ItemId') AS BIGINT) FROM inventory_batches "
                       "WHERE json_valid(record) AND json_type(record, '$.ItemId') IN ('BIGINT', 'UBIGINT')", small_dir)
    by_id = {r.record_id: r.ItemId for r in rows}
    assert all(by_id[rid] == item_id for rid, item_id in ids)


def test_rebuild_drift_counts_the_late_readings(spark, small_dir):
    drift = {r.item: r.missing_readings for r in job("refined_rebuild_drift")(spark, small_dir).collect()}
    late = Counter(r.item for r in job("late_readings_report")(spark, small_dir).collect())
    assert {k: v for k, v in drift.items() if v} == dict(late)
