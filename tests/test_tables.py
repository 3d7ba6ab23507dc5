"""Catalog tables over a location, partition registration and dynamic partition overwrite."""

from __future__ import annotations

import tempfile
import uuid

from lakeops.sources.schemas import declared
from lakeops.sources.tables import (add_partition, external_table, overwrite_partitions, partitioned_write,
                                    register_new_partitions, table_scan)

SCHEMA = declared("id bigint, label string, day string")


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_partitions_written_by_path_appear_only_once_registered(spark):
    location = tempfile.mkdtemp(prefix="lakeops-ext-") + "/t"
    partitioned_write(_rows(spark, [(1, "a", "20250301")]), location, ["day"], mode="append")
    name = "ext_" + uuid.uuid4().hex[:8]
    external_table(spark, name, SCHEMA, ["day"], location)
    register_new_partitions(spark, name)
    assert spark.table(name).count() == 1
    partitioned_write(_rows(spark, [(2, "b", "20250302"), (3, "c", "20250303")]), location, ["day"], mode="append")
    assert spark.table(name).count() == 1
    add_partition(spark, name, {"day": "20250302"})
    add_partition(spark, name, {"day": "20250302"})
    assert sorted(r.id for r in spark.table(name).collect()) == [1, 2]
    register_new_partitions(spark, name)
    assert sorted((r.id, r.day) for r in spark.table(name).collect()) == [(1, "20250301"), (2, "20250302"),
                                                                          (3, "20250303")]


def test_dynamic_overwrite_replaces_only_touched_partitions(spark):
    location = tempfile.mkdtemp(prefix="lakeops-dyn-") + "/t"
    partitioned_write(_rows(spark, [(1, "a", "d1"), (2, "b", "d2"), (3, "c", None)]), location, ["day"], mode="append")
    overwrite_partitions(_rows(spark, [(4, "x", "d2"), (5, "y", None)]), location, ["day"])
    got = sorted((r.id, r.day) for r in table_scan(spark, location, SCHEMA).collect())
    assert got == [(1, "d1"), (4, "d2"), (5, None)]
