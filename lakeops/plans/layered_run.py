"""The stored inventory layers, kept current batch by batch in steps that can be repeated.

Each step names its results after the batch it is for, and notes in a log what it has
finished.  A step that stopped anywhere can therefore run again: it goes on from the results
that it had completely stored, overwrites unfinished ones, never adds to them, and a later step
takes in everything that earlier runs left undone.  Partitions are only replaced from content
that is completely stored elsewhere, so a stop in the middle of a replacement loses nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeops.operators.mutate import replace_rows, same_keys
from lakeops.plans import layers as L
from lakeops.sources.schemas import declared
from lakeops.sources.tables import (completely_written, empty_partitions, in_partitions_of, no_rows, overwrite_partitions,
                                    partitioned_write, table_or_empty, table_scan)

LOG_SCHEMA = declared("step string, batch int, revision int")
CHANGE_SCHEMA = declared("action string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in L.SILVER_SCHEMA) + ", former_date string")
GROUP_SCHEMA = declared("item string, date string")
LAST_SCHEMA = declared(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in L.SILVER_SCHEMA) + ", mark_time timestamp_ntz")

# A batch and its revision: 0 for the batch itself, then one for each later repair.
State = tuple[int, int]


def _numbered(schema: StructType) -> StructType:
    return StructType(schema.fields + LOG_SCHEMA.fields[1:])


@dataclass
class LayerPaths:
    """Locations of the three stored layers and of what the steps keep for each other."""

    root: str
    bronze: str = ""
    silver: str = ""
    gold: str = ""

    def __post_init__(self):
        self.bronze = self.bronze or f"{self.root}/raw"
        self.silver = self.silver or f"{self.root}/refined"
        self.gold = self.gold or f"{self.root}/totals"


@dataclass
class LayeredRun:
    """Raw ingestion, refinement and totals over successive message batches.

    The first refresh seeds the refined table from one item at one hour of day; later ones
    extend it with readings newer than each item's latest one.  ``allowed`` lists the items
    that are followed, as codes or as a table with a column ``item``.
    """

    spark: SparkSession
    paths: LayerPaths
    allowed: DataFrame | list[str]
    seed_item: str
    seed_hour: int

    # ------------------------------------------------------------ progress and writes

    def wrote(self, what: str) -> None:
        """Called after every write with its name; subclasses may report it or stop there."""

    def finished(self) -> dict[str, list[State]]:
        """States that each step ('ingested', 'refined', 'totals') has finished, in order."""
        out = defaultdict(list)
        log = table_or_empty(self.spark, f"{self.paths.root}/_progress", LOG_SCHEMA)
        for step, *state in sorted(set(map(tuple, log.collect()))):
            out[step].append(tuple(state))
        return out

    def last(self, step: str) -> State:
        """The latest state that ``step`` finished, (0, 0) if none."""
        return (self.finished()[step] or [(0, 0)])[-1]

    def _finish(self, step: str, at: State) -> None:
        entry = [F.lit(v).alias(f.name) for v, f in zip((step, *at), LOG_SCHEMA, strict=True)]
        self.spark.range(1, numPartitions=1).select(*entry).write.mode("append").parquet(f"{self.paths.root}/_progress")
        self.wrote(f"{step} {at} noted")

    def _kept(self, name: str, at: State) -> str:
        return f"{self.paths.root}/_{name}/batch={at[0]}/revision={at[1]}"

    def _keep(self, df: DataFrame, name: str, at: State) -> DataFrame:
        """Store ``df`` for one state in place of any former attempt, and read it back."""
        df.write.mode("overwrite").parquet(self._kept(name, at))
        self.wrote(f"{name} {at}")
        return self.spark.read.schema(df.schema).parquet(self._kept(name, at))

    def _keep_once(self, name: str, at: State, schema: StructType, compute: Callable[[], DataFrame]) -> DataFrame:
        """What a former attempt completely stored for one state; failing that, what ``compute`` gives, stored now.

        Only for results that follow from the state alone, so that another attempt would give the same.
        """
        if completely_written(self.spark, self._kept(name, at)):
            return self.spark.read.schema(schema).parquet(self._kept(name, at))
        return self._keep(compute(), name, at)

    def _all_kept(self, name: str, schema: StructType) -> DataFrame:
        return table_or_empty(self.spark, f"{self.paths.root}/_{name}", _numbered(schema))

    def _stage(self, step: str, at: State, content: DataFrame) -> None:
        self._keep(content, f"new_{step}", at)
        self._finish(f"{step} staged", at)

    def _publish(self, step: str, at: State, path: str, schema: StructType, cols: list[str], moved: DataFrame | None = None) -> None:
        """Replace partitions by their staged content; partitions of ``moved`` that got none lose their rows."""
        staged = self.spark.read.schema(schema).parquet(self._kept(f"new_{step}", at))
        overwrite_partitions(staged, path, cols)
        self.wrote(f"{step} {at}")
        if moved is not None:
            empty_partitions(self.spark.read.schema(schema).parquet(path), same_keys(moved, staged, cols, "left_anti"), cols)
            self.wrote(f"{step} {at} moved")
        self._finish(step, at)

    # ------------------------------------------------------------ steps

    def ingest(self, messages: DataFrame, batch: int | None = None) -> None:
        """Store the raw rows of one batch of messages.

        ``batch`` numbers the batches from 1 and defaults to the next one.  A given number stands for
        the same messages each time: once their rows are completely stored, they are not read again.
        """
        done = self.last("ingested")[0]
        number = batch or done + 1
        if number > done:
            path = f"{self.paths.bronze}/batch={number}"
            if not (batch and completely_written(self.spark, path)):
                partitioned_write(L.raw_readings(messages, self.allowed), path, L.LAYER_PARTITIONS, mode="overwrite")
                self.wrote(f"raw {number}")
            self._finish("ingested", (number, 0))

    def raw_rows(self, after: int, until: int) -> DataFrame:
        """Raw rows, with their ``batch``, of the batches after one and up to another."""
        rows = table_scan(self.spark, self.paths.bronze, StructType(L.BRONZE_SCHEMA.fields + [LOG_SCHEMA["batch"]]))
        return rows.filter((F.col("batch") > after) & (F.col("batch") <= until))

    def refresh_refined(self) -> None:
        """Bring the refined table up to date with all batches ingested so far.

        After the first refresh that follows the seed, every reading then stored is at or below its
        item's mark, so only later batches can add rows.  One stored row per item tells
        marks and former last rows; of the refined table only changed partitions are read.
        """
        done = self.finished()
        (batch, _), former = (done["ingested"] or [(0, 0)])[-1], (done["refined"] or [(0, 0)])[-1]
        if batch <= former[0]:
            return
        at = (batch, 0)
        if at not in done["refined staged"]:
            if former == (0, 0):
                last = no_rows(self.spark, LAST_SCHEMA)
                changes = self._keep_once("changes", at, CHANGE_SCHEMA, lambda: self._seed(batch))
            else:
                last = self.spark.read.schema(LAST_SCHEMA).parquet(self._kept("last", former))
                known = former[0] if len(done["refined"]) > 1 else 0
                changes = self._keep_once("changes", at, CHANGE_SCHEMA, lambda: L.silver_changes(last, self._admitted(at, last, known)))
            self._keep_once("last", at, LAST_SCHEMA, lambda: L.last_rows(last, changes.filter("action = 'insert'")))
            self._keep_once("new_refined", at, L.SILVER_SCHEMA, lambda: self._refined_with(changes, changes))
            self._finish("refined staged", at)
        self._publish("refined", at, self.paths.silver, L.SILVER_SCHEMA, L.LAYER_PARTITIONS)

    def _seed(self, batch: int) -> DataFrame:
        """Rows that the first refresh inserts into the refined table."""
        seeded = L.silver_bootstrap(self.raw_rows(0, batch), self.seed_item, self.seed_hour)
        return seeded.select(F.lit("insert").alias("action"), *L.SILVER_COLS)

    def _admitted(self, at: State, last: DataFrame, known: int) -> DataFrame:
        """Raw readings of batches after ``known`` that a later refresh admits."""
        marks = last.select("item", F.col("inventory_time").alias("mark_time"))
        return self._keep_once("admitted", at, L.BRONZE_SCHEMA, lambda: L.admitted_rows(marks, self.raw_rows(known, at[0])))

    def _refined_with(self, changes: DataFrame, touched: DataFrame) -> DataFrame:
        """New content of the touched partitions of the refined table."""
        stored = in_partitions_of(table_or_empty(self.spark, self.paths.silver, L.SILVER_SCHEMA), touched, L.LAYER_PARTITIONS)
        return replace_rows(stored, changes.select(*L.SILVER_COLS), ["item", "inventory_time"])

    def changes(self, after: State = (0, 0)) -> DataFrame:
        """Rows that finished refreshes after a state inserted into or updated in the refined table, with ``batch`` and ``revision``."""
        states = [s for s in self.finished()["refined"] if s > after]
        if not states:
            return no_rows(self.spark, _numbered(CHANGE_SCHEMA))
        states = self.spark.createDataFrame(pa.table(list(zip(*states, strict=True)), names=["batch", "revision"]))
        newer = (F.col("batch") > after[0]) | ((F.col("batch") == after[0]) & (F.col("revision") > after[1]))
        rows = self._all_kept("changes", CHANGE_SCHEMA).filter(newer)
        return rows.join(states, ["batch", "revision"], "left_semi")

    def refresh_totals(self) -> None:
        """Bring the daily totals up to date with the refined table, whatever refreshes were missed.

        Inserted readings are added to the stored totals; only days that got some are
        rewritten.  After a repair of the refined table the groups concerned are summed anew.
        """
        done = self.finished()
        at, former = (done["refined"] or [(0, 0)])[-1], (done["totals"] or [(0, 0)])[-1]
        if at <= former:
            return
        repaired = any(state > former and state[1] for state in done["refined"])
        changes = self.changes(after=former)
        if at not in done["totals staged"]:
            restate = former == (0, 0) or repaired
            self._keep_once("new_totals", at, L.GOLD_SCHEMA, lambda: self._totals_with(at, changes, restate))
            self._finish("totals staged", at)
        self._publish("totals", at, self.paths.gold, L.GOLD_SCHEMA, L.GOLD_PARTITIONS,
                      self._groups(changes).select("date").distinct() if repaired else None)

    @staticmethod
    def _groups(changes: DataFrame) -> DataFrame:
        """Items and days that changed rows are in or have left."""
        return changes.select("item", "date").union(changes.filter(F.col("revision") > 0).select("item", "former_date")).distinct()

    def _totals_with(self, at: State, changes: DataFrame, restate: bool) -> DataFrame:
        """New content of the days of the totals in which the refined table changed, summed anew or added to.

        The groups concerned are stored first, since they are read several times and are far fewer than the changes.
        """
        stored = table_or_empty(self.spark, self.paths.gold, L.GOLD_SCHEMA)
        if restate:
            return self._restated(stored, self._keep_once("groups", at, GROUP_SCHEMA, lambda: self._groups(changes)))
        added = self._keep_once("added", at, L.GOLD_SCHEMA, lambda: L.refresh_totals(stored, changes.filter("action = 'insert'")))
        return L.upsert_totals(in_partitions_of(stored, added, L.GOLD_PARTITIONS), added)

    def _restated(self, stored: DataFrame, groups: DataFrame) -> DataFrame:
        """Days that hold one of the (item, date) groups, with these groups summed from the refined table."""
        refined = in_partitions_of(L.read_silver(self.spark, self.paths.silver), groups, ["date"])
        others = same_keys(in_partitions_of(stored, groups, L.GOLD_PARTITIONS), groups, L.GOLD_KEYS, "left_anti")
        return others.unionByName(L.daily_totals(same_keys(refined, groups, L.GOLD_KEYS, "left_semi")))

    def update(self) -> None:
        """Refresh the refined table and the totals; does nothing if both are current."""
        self.refresh_refined()
        self.refresh_totals()

    def run_batch(self, messages: DataFrame) -> None:
        self.ingest(messages)
        self.update()

    # ------------------------------------------------------------ checks and repairs

    def marks_table(self) -> DataFrame:
        """Per refresh (``batch_no``), each item's latest refined time just before it."""
        rows = self._all_kept("last", LAST_SCHEMA).filter("revision = 0 AND mark_time IS NOT NULL")
        return rows.select("item", F.col("batch").alias("batch_no"), "mark_time")

    def late_readings(self) -> DataFrame:
        """Raw rows that no refresh admitted, since they were at or before their item's mark.

        The seed takes one hour of one item, so the first refresh after it judges all earlier batches.
        """
        refreshes = sorted({b for b, _ in self.finished()["refined"]})
        judged, at = [], 1
        for refresh in refreshes[1:]:
            judged += [(b, refresh) for b in range(at, refresh + 1)]
            at = refresh + 1
        rows = self.raw_rows(0, refreshes[-1] if refreshes else 0).filter(F.col("inventory_time").isNotNull())
        rows = rows.join(self.spark.createDataFrame(judged, "batch int, batch_no int"), "batch", "left")
        marked = rows.join(self.marks_table(), ["item", "batch_no"], "left")
        return marked.filter(F.col("batch_no").isNull() | (F.col("inventory_time") <= F.col("mark_time")))

    def backfill(self) -> DataFrame:
        """Merge late readings into the refined table and correct the totals; returns the rows written.

        Afterwards both tables equal a full rebuild.  Running it again writes nothing.
        """
        self.update()
        done = self.finished()
        former = done["refined"][-1] if done["refined"] else (0, 0)
        at = (former[0], former[1] + 1)
        if at not in done["refined staged"]:
            refined = L.read_silver(self.spark, self.paths.silver)
            late = self._keep(L.preferred_late_readings(refined, self.late_readings()), "late", at)
            if late.isEmpty():
                return no_rows(self.spark, CHANGE_SCHEMA)
            changes = self._keep(L.late_repairs(refined, late), "changes", at)
            last = self.spark.read.schema(LAST_SCHEMA).parquet(self._kept("last", former))
            kept = same_keys(last, changes, ["item", "inventory_time"], "left_anti")
            self._keep(L.last_rows(kept, changes), "last", at)
            self._stage("refined", at, self._refined_with(changes, self._places(changes)))
        changes = self.spark.read.schema(CHANGE_SCHEMA).parquet(self._kept("changes", at))
        self._publish("refined", at, self.paths.silver, L.SILVER_SCHEMA, L.LAYER_PARTITIONS, self._places(changes))
        self.refresh_totals()
        return changes

    @staticmethod
    def _places(changes: DataFrame) -> DataFrame:
        """Partitions that changed rows are in or have left."""
        return changes.select("date", "hour").union(changes.select("former_date", "hour")).distinct()

    def reconcile_totals(self) -> DataFrame:
        """Stored totals compared with the refined table; see ``reconciled_totals``."""
        return L.reconciled_totals(table_or_empty(self.spark, self.paths.gold, L.GOLD_SCHEMA), L.read_silver(self.spark, self.paths.silver))

    def repair_totals(self) -> None:
        """Sum the groups anew whose stored totals do not match the refined table; matching days are not rewritten."""
        at = self.last("refined")
        groups = self._keep(self.reconcile_totals().filter("status <> 'match'").select(*L.GOLD_KEYS), "mismatches", at)
        if not groups.isEmpty():
            stored = table_or_empty(self.spark, self.paths.gold, L.GOLD_SCHEMA)
            self._stage("totals", at, self._restated(stored, groups))
            self._publish("totals", at, self.paths.gold, L.GOLD_SCHEMA, L.GOLD_PARTITIONS, groups.select("date").distinct())
