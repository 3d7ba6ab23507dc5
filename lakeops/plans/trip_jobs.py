"""Jobs on the keyed trips table: load, upsert replay, deletes, time travel and incremental reads.

The input ``trip_commits`` is the write log of the table: every row of every commit,
in commit order.  A record is (uuid, partitionpath); ``ts`` orders rows within a
commit and ``write_id`` breaks ties.  The table is stored as a commit log (one folder
per commit instant) plus a snapshot partitioned by the three levels of the path.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeops.operators import keyed as K
from lakeops.operators.relational import latest_per_group
from lakeops.session import new_work_dir
from lakeops.sources.schemas import declared
from lakeops.sources.tables import (empty_partitions, matching_partitions, overwrite_partitions, partitioned_write,
                                    read_input)

KEYS = ["uuid", "partitionpath"]
PAYLOAD = ["ts", "rider", "driver", "fare", "begin_lon", "begin_lat", "end_lon", "end_lat"]
TABLE_COLS = KEYS + PAYLOAD + ["_commit_time"]
LEVELS = ["zone", "land", "town"]
FARE_THRESHOLD = 20.0
LOG_SCHEMA = declared("write_id bigint, operation string, uuid string, partitionpath string, ts double, "
                      "rider string, driver string, fare double, begin_lon double, begin_lat double, "
                      "end_lon double, end_lat double, commit_time string")
SNAPSHOT_SCHEMA = declared("uuid string, partitionpath string, ts double, rider string, driver string, fare double, "
                           "begin_lon double, begin_lat double, end_lon double, end_lat double, _commit_time string, "
                           "zone string, land string, town string")


class TripTable:
    """A keyed trips table under ``root``: commit log, rejected rows and path-partitioned snapshot."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def log_path(self):
        return f"{self.root}/commits"

    @property
    def snapshot_path(self):
        return f"{self.root}/snapshot"

    def write_commits(self, log: DataFrame) -> None:
        """Append commits: accepted rows into one folder per commit instant, NULL-key rows aside."""
        ok = K.has_keys(KEYS)
        partitioned_write(log.filter(ok), self.log_path, ["commit_time"], mode="append")
        log.filter(~ok).write.mode("append").parquet(f"{self.root}/rejected")

    def log(self) -> DataFrame:
        """The accepted commit rows; the commit folder name is read back as the text it was."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def state(self, upto: str | None = None) -> DataFrame:
        return K.state_as_of(self.log(), KEYS, "commit_time", "ts", "write_id", "operation", PAYLOAD, upto=upto)

    def compact(self, upto: str | None = None) -> DataFrame:
        """Write the live records as the snapshot, partitioned by path level; returns it read back."""
        levels = F.split(F.col("partitionpath"), "/", 3)
        snap = self.state(upto).select(*TABLE_COLS, *[F.get(levels, F.lit(i)).alias(n) for i, n in enumerate(LEVELS)])
        partitioned_write(snap, self.snapshot_path, LEVELS, mode="overwrite")
        return self.snapshot()

    def snapshot(self) -> DataFrame:
        return self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self.snapshot_path).select(*TABLE_COLS)

    def locations(self) -> DataFrame:
        """Key, last commit, stored file and position in that file, from 0, of every record of the snapshot."""
        stored = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self.snapshot_path)
        return stored.select(*KEYS, "_commit_time", F.col("_metadata.file_name").alias("file_name"),
                             F.col("_metadata.row_index").alias("row_index"))

    def images_of_deleted(self) -> DataFrame:
        """Log rows, other than deletes, of records that their last write deleted."""
        last = K.precombine(self.log(), KEYS, ["commit_time", "ts", "write_id"], ["operation"])
        gone = last.filter(F.col("operation") == K.DELETE).select(*KEYS)
        return self.log().filter(F.col("operation") != K.DELETE).join(gone, KEYS, "left_semi")

    def purge_deleted(self) -> None:
        """Remove every image of deleted records from the log, and with it from every version of the table.

        The delete rows stay: they hold only keys and times, tell later readers that the record is gone, and
        let a purge that stopped midway find the rest.  Only commits that hold such images are rewritten.
        """
        purged = self.images_of_deleted().select("write_id", "commit_time")
        listed = f"{self.root}/purged-{uuid4().hex[:12]}"
        purged.write.parquet(f"{listed}/ids")
        purged = self.spark.read.schema(purged.schema).parquet(f"{listed}/ids")
        if purged.isEmpty():
            return
        touched = purged.select("commit_time").distinct()
        rest = self.log().join(touched, "commit_time", "left_semi").join(purged, ["commit_time", "write_id"], "left_anti")
        rest.select(*LOG_SCHEMA.fieldNames()).write.parquet(f"{listed}/rest")
        rest = self.spark.read.schema(LOG_SCHEMA).parquet(f"{listed}/rest")
        overwrite_partitions(rest, self.log_path, ["commit_time"])
        emptied = touched.join(rest.select("commit_time").distinct(), "commit_time", "left_anti")
        empty_partitions(self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path), emptied, ["commit_time"])

    def glob(self, pattern: str) -> DataFrame:
        """Snapshot records under partition folders matching a ``level/level/level`` glob."""
        stored = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(self.snapshot_path)
        got = matching_partitions(stored, LEVELS, pattern)
        return got.filter(F.size(F.split("partitionpath", "/")) == len(LEVELS)).select(*TABLE_COLS)


def _log(spark, data_dir) -> DataFrame:
    return read_input(spark, data_dir, "trip_commits")


def _state(spark: SparkSession, data_dir: str, upto: str | None = None, after: str | None = None) -> DataFrame:
    """Live records after all commits, or those up to an instant, straight from the write log; with ``after``, only later written ones."""
    return K.state_as_of(_log(spark, data_dir), KEYS, "commit_time", "ts", "write_id", "operation", PAYLOAD, upto=upto, after=after)


def _loaded(spark, data_dir, name) -> TripTable:
    t = TripTable(spark, new_work_dir(spark, name))
    t.write_commits(_log(spark, data_dir))
    return t


def trips_keyed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table started from its first commit only: one row per record, NULL keys rejected."""
    log = _log(spark, data_dir)
    t = TripTable(spark, new_work_dir(spark, "trips-load"))
    t.write_commits(log.filter(F.col("commit_time") == K.nth_instant(log, "commit_time", 0)))
    return t.compact()


def trips_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state after replaying every commit as keyed upserts and deletes."""
    return _loaded(spark, data_dir, "trips-upsert").compact()


def trips_delete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-commit table minus every (uuid, partitionpath) listed by a delete row of the log."""
    log = _log(spark, data_dir)
    first, last = log.agg(F.min("commit_time"), F.max("commit_time")).first()
    t = TripTable(spark, new_work_dir(spark, "trips-delete"))
    t.write_commits(log.filter(F.col("commit_time") == first))
    target = t.state()
    pairs = log.filter((F.col("operation") == K.DELETE) & K.has_keys(KEYS)).select(*KEYS).distinct()
    doomed = target.join(pairs, KEYS, "left_semi")
    delete_commit = doomed.select(
        F.xxhash64(*KEYS).alias("write_id"), F.lit(K.next_instant(last)).alias("commit_time"),
        F.lit(K.DELETE).alias("operation"), *KEYS, "ts")
    t.write_commits(delete_commit)
    return t.compact()


def trips_snapshot_fare_filter(spark: SparkSession, data_dir: str, threshold: float = FARE_THRESHOLD) -> DataFrame:
    """Live trips with fare strictly above ``threshold``."""
    snap = _state(spark, data_dir)
    return snap.filter(F.col("fare") > threshold).select(
        "uuid", "partitionpath", "driver", "fare", "begin_lon", "begin_lat", "ts")


def trips_commit_listing(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Commit instants still visible in live rows, oldest first, at most ``n``."""
    return K.commit_listing(_state(spark, data_dir), n)


def trips_incremental_pull(spark: SparkSession, data_dir: str, begin: str = "20250315000000",
                           threshold: float = FARE_THRESHOLD) -> DataFrame:
    """Latest image of trips written after ``begin`` with fare above ``threshold``."""
    return _state(spark, data_dir, after=begin).filter(F.col("fare") > threshold).select(
        "uuid", "partitionpath", "_commit_time", "fare", "begin_lon", "begin_lat", "ts")


def trips_point_in_time(spark: SparkSession, data_dir: str, begin: str = "000", end: str = "20250315000000",
                        threshold: float = FARE_THRESHOLD) -> DataFrame:
    """Trips as of ``end`` (inclusive) last written after ``begin``, fare above ``threshold``.

    The fare filter applies to each record's image as of ``end``, after the newest row
    per record is chosen, so a later or an earlier image never leaks in.
    """
    return _state(spark, data_dir, upto=end, after=begin).filter(F.col("fare") > threshold).select(
        "uuid", "partitionpath", "_commit_time", "driver", "fare", "begin_lon", "begin_lat", "ts")


def partition_glob_scan(spark: SparkSession, data_dir: str, pattern: str = "north/*/*") -> DataFrame:
    """Live trips read through a wildcard over the three partition levels."""
    t = _loaded(spark, data_dir, "trips-glob")
    t.compact()
    return t.glob(pattern).select("uuid", "partitionpath", "ts", "rider", "driver", "fare", "_commit_time")


def trips_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail: per commit and operation, its version, rows written and rows rejected."""
    return K.commit_history(_log(spark, data_dir), KEYS, "commit_time", "operation")


def trips_version_as_of(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """The table exactly as it stood after the commit with 0-based rank ``version``."""
    instant = K.nth_instant(_log(spark, data_dir), "commit_time", version)
    if instant is None:
        raise ValueError(f"the table has no version {version}")
    return _state(spark, data_dir, upto=instant).select(*TABLE_COLS)


def trips_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version number with the whole snapshot after it."""
    version = _log(spark, data_dir).agg(F.count_distinct("commit_time")).first()[0] - 1
    snap = _state(spark, data_dir)
    return snap.select(F.lit(version).cast("bigint").alias("version"), "uuid", "partitionpath", "ts", "fare",
                       "_commit_time")


def trips_changes_between(spark: SparkSession, data_dir: str, begin: str = "20250308000000",
                          end: str = "20250322000000") -> DataFrame:
    """Records inserted, updated or deleted between the states as of ``begin`` and ``end``."""
    return K.changes_between(_log(spark, data_dir), KEYS, "commit_time", "ts", "write_id", "operation", "fare", begin, end)


def pick_keys_to_delete(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The first ``n`` live keys by uuid then path; a delete commit then removes exactly them."""
    t = _loaded(spark, data_dir, "trips-pick")
    snap = t.compact()
    picked_path = f"{t.root}/picked"
    order = [F.col("uuid").asc(), F.col("partitionpath").asc()]
    picked = snap.orderBy(*order).limit(n)
    picked.select(*KEYS, "ts").write.mode("overwrite").parquet(picked_path)
    picked = spark.read.parquet(picked_path)
    last = t.log().agg(F.max("commit_time")).first()[0]
    t.write_commits(picked.select(F.xxhash64(*KEYS).alias("write_id"),
                                  F.lit(K.next_instant(last)).alias("commit_time"),
                                  F.lit(K.DELETE).alias("operation"), *KEYS, "ts"))
    t.compact()
    return picked.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *KEYS)


def stamp_commit_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rows stamped with commit time, a per-commit sequence number, record key and path."""
    rows = K.accepted(_log(spark, data_dir), KEYS)
    won = K.precombine(rows, KEYS, ["commit_time", "ts", "write_id"],
                       [c for c in PAYLOAD if c != "ts"] + ["operation"])
    live = won.filter(F.col("operation") != K.DELETE)
    return live.select(F.col("commit_time").alias("_commit_time"),
                       F.concat_ws("_", F.col("commit_time"), F.col("write_id").cast("string")).alias("_commit_seqno"),
                       F.col("uuid").alias("_record_key"), F.col("partitionpath").alias("_partition_path"),
                       "rider", "driver", "fare")


def trips_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image of every trip record with the commits between which it was valid; stored and read back."""
    won = K.winners_per_commit(_log(spark, data_dir), KEYS, "commit_time", "ts", "write_id", [c for c in PAYLOAD if c != "ts"] + ["operation"])
    path = new_work_dir(spark, "trips-record-history")
    history = K.record_history(won, KEYS, "commit_time", "operation").select(*KEYS, "valid_from", "valid_to", *PAYLOAD)
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def trips_path_fares_by_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live trips and their fares per path after each commit that touched it, from the commits' changes alone.

    The latest row of each path is also stored as the table of current totals.
    """
    root = new_work_dir(spark, "trips-path-fares")
    won = K.winners_per_commit(_log(spark, data_dir), KEYS, "commit_time", "ts", "write_id", ["fare", "operation"])
    changes = K.group_changes(won, KEYS, "partitionpath", "commit_time", "operation", "fare")
    so_far = Window.partitionBy("partitionpath").orderBy("commit_time")
    totals = changes.select(
        "commit_time", "partitionpath", F.sum("records").over(so_far).alias("live_trips"),
        F.when(F.sum("valued").over(so_far) > 0, F.sum("value").over(so_far).cast("double")).alias("fare_total"))
    totals.write.parquet(f"{root}/by-commit")
    stored = spark.read.schema(totals.schema).parquet(f"{root}/by-commit")
    latest_per_group(stored, ["partitionpath"], ["commit_time"], ["live_trips", "fare_total"]).write.parquet(f"{root}/current")
    return stored


def trips_record_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored file that holds each live trip and the trip's position in it, to trace a wrong record to its file."""
    t = _loaded(spark, data_dir, "trips-locations")
    t.compact()
    return t.locations().select(F.col("uuid").alias("_record_key"), F.col("partitionpath").alias("_partition_path"),
                                "_commit_time", F.col("file_name").alias("_file_name"), F.col("row_index").alias("_row_index"))


def _live_after(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Live trips and their fares right after each of ``commits``."""
    won = K.winners_per_commit(log, KEYS, "commit_time", "ts", "write_id", ["fare", "operation"])
    changes = K.group_changes(won, KEYS, "partitionpath", "commit_time", "operation", "fare").groupBy("commit_time").agg(
        *[F.sum(c).alias(c) for c in ("records", "valued", "value")])
    so_far = Window.orderBy("commit_time")  # one row per commit
    return commits.join(changes, "commit_time", "left").select(
        "commit_time", F.coalesce(F.sum("records").over(so_far), F.lit(0)).alias("live_trips"),
        F.when(F.sum("valued").over(so_far) > 0, F.sum("value").over(so_far).cast("double")).alias("fare_total"))


def trips_deleted_data_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge deleted trips from the write log and so from every earlier version; per commit, what went and what is left."""
    t = _loaded(spark, data_dir, "trips-purge")
    commits = _log(spark, data_dir).select("commit_time").distinct()
    images = t.images_of_deleted().groupBy("commit_time").agg(F.count(F.lit(1)).alias("log_rows_purged"))
    before = _live_after(commits, t.log()).join(images, "commit_time", "left").select(
        "commit_time", F.col("live_trips").alias("records_before"), F.coalesce("log_rows_purged", F.lit(0)).alias("log_rows_purged"))
    before.write.parquet(f"{t.root}/before-purge")
    t.purge_deleted()
    before = spark.read.schema(before.schema).parquet(f"{t.root}/before-purge")
    return before.join(_live_after(commits, t.log()), "commit_time").select(
        "commit_time", "records_before", (F.col("records_before") - F.col("live_trips")).alias("records_purged"),
        "fare_total", "log_rows_purged")


def trips_compaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition path: rows in the commit log, live records, deleted records and
    superseded rows, to decide which paths are worth compacting."""
    log = K.accepted(_log(spark, data_dir), KEYS)
    won = K.precombine(log, KEYS, ["commit_time", "ts", "write_id"], ["operation"])
    per_key = won.groupBy("partitionpath").agg(
        F.count(F.when(F.col("operation") != K.DELETE, 1)).alias("live_records"),
        F.count(F.when(F.col("operation") == K.DELETE, 1)).alias("deleted_records"))
    rows = log.groupBy("partitionpath").agg(F.count(F.lit(1)).alias("log_rows"))
    return (rows.join(per_key, "partitionpath")
                .select("partitionpath", F.col("log_rows").cast("bigint"), F.col("live_records").cast("bigint"),
                        F.col("deleted_records").cast("bigint"),
                        (F.col("log_rows") - F.col("live_records")).cast("bigint").alias("superseded_rows")))
