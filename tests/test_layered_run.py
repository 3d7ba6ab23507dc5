"""The stored layers after steps that stop, come late or go wrong, compared with an undisturbed run and a full rebuild."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from lakeops.plans import layers as L
from lakeops.plans.layered_run import LayeredRun, LayerPaths
from lakeops.sources.tables import partitioned_write, table_or_empty
from lakeops.streaming.layered import refresh_from_topic

MESSAGE = "msg_id long, value binary"


def messages(spark, rows):
    """Messages made up for the test: (payload date, item, time, quantity)."""
    day = F.translate(F.col("ts").substr(1, 10), "-", "/")
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "msg_id long, date string, item string, ts string, quantity long")
    return df.select("msg_id", F.to_json(F.struct(F.coalesce("date", day).alias("date"), "item", "ts", "quantity")).cast("binary").alias("value"))


# The third batch has late readings: one before all others, one between two, one that beats a stored reading of the same time
# and moves it to another day, one that loses, one of an item that is new, and two at the same time.
BATCHES = [
    [(None, "TEA", "2030-01-01 09:00:00", 5), (None, "TEA", "2030-01-01 09:30:00", 7), (None, "TEA", "2030-01-01 11:00:00", 1),
     (None, "JAM", "2030-01-01 10:00:00", 2)],
    [(None, "TEA", "2030-01-01 12:00:00", 4), ("2030/01/09", "TEA", "2030-01-02 08:00:00", 3), (None, "JAM", "2030-01-02 08:00:00", None),
     (None, "JAM", "2030-01-03 08:00:00", 6), (None, "RICE", "2030-01-01 09:00:00", 1)],
    [(None, "TEA", "2030-01-01 07:15:00", 9), (None, "TEA", "2030-01-01 11:30:00", 8), (None, "TEA", "2030-01-02 08:00:00", 30),
     (None, "TEA", "2030-01-01 12:00:00", 3), (None, "OATS", "2029-12-31 23:59:59", 2), (None, "JAM", "2030-01-02 20:00:00", 5),
     (None, "JAM", "2030-01-02 20:00:00", 6), (None, "TEA", "2030-01-04 09:00:00", 2)],
]
ITEMS = ["TEA", "JAM", "OATS", "RICE"]


def state(run):
    """Rows of the three tables."""
    spark, p = run.spark, run.paths
    return [sorted(map(str, table_or_empty(spark, path, schema).collect()))
            for path, schema in ((p.bronze, L.BRONZE_SCHEMA), (p.silver, L.SILVER_SCHEMA), (p.gold, L.GOLD_SCHEMA))]


def layers_at(spark, root, kind=LayeredRun):
    return kind(spark, LayerPaths(str(root)), ITEMS, "TEA", 9)


class Stopped(Exception):
    """Stands for the end of a process."""


class StoppedRun(LayeredRun):
    stops = set()

    def wrote(self, what):
        if what not in self.stops:
            self.stops.add(what)
            raise Stopped(what)


def until_done(step):
    """Call ``step`` until nothing stops it; returns where it was stopped."""
    stops = []
    while True:
        try:
            step()
            return stops
        except Stopped as e:
            stops.append(str(e))


def test_steps_stopped_after_any_write_end_like_an_undisturbed_run(spark, tmp_path):
    calm, stopped = layers_at(spark, tmp_path / "calm"), layers_at(spark, tmp_path / "stopped", StoppedRun)
    for number, rows in enumerate(BATCHES, start=1):
        batch = messages(spark, rows)
        calm.ingest(batch, number)
        assert len(until_done(lambda: stopped.ingest(batch, number))) == 2
        assert state(stopped) == state(calm)
        for step in ("refresh_refined", "refresh_totals"):
            getattr(calm, step)()
            assert len(until_done(getattr(stopped, step))) >= 4
            getattr(stopped, step)()
            assert state(stopped) == state(calm)
    assert len(until_done(stopped.backfill)) > 8 and calm.backfill().count() > 0
    assert state(stopped) == state(calm)


def test_a_step_that_stopped_computes_no_stored_result_again(spark, tmp_path):
    class Counted(StoppedRun):
        stops, writes = set(), []

        def wrote(self, what):
            self.writes.append(what)
            super().wrote(what)

    run = layers_at(spark, tmp_path / "run", Counted)
    for number, rows in enumerate(BATCHES, start=1):
        for step in (lambda: run.ingest(messages(spark, rows), number), run.refresh_refined, run.refresh_totals):
            until_done(step)
    again = {what for what in run.writes if run.writes.count(what) > 1}
    # Only partitions that were being replaced are written again, since no marker tells whether all of them were.
    assert again == {f"{table} ({number}, 0)" for table in ("refined", "totals") for number in (1, 2, 3)}


def test_an_unfinished_result_is_stored_again(spark, tmp_path):
    calm, stopped = layers_at(spark, tmp_path / "calm"), layers_at(spark, tmp_path / "stopped")

    class Torn(LayeredRun):
        def wrote(self, what):
            folder = {"raw 2": "raw/batch=2", "changes (2, 0)": "_changes/batch=2/revision=0"}.get(what)
            if folder:  # the process ends while the files are being written: some are missing, and so is the marker
                for file in (tmp_path / "stopped" / folder).rglob("*"):
                    if file.name == "_SUCCESS" or file.suffix == ".parquet":
                        file.unlink()
                raise Stopped

    for run in (calm, stopped):
        run.run_batch(messages(spark, BATCHES[0]))
    calm.run_batch(messages(spark, BATCHES[1]))
    torn = layers_at(spark, tmp_path / "stopped", Torn)
    with pytest.raises(Stopped):
        torn.ingest(messages(spark, BATCHES[1]), 2)
    stopped.ingest(messages(spark, BATCHES[1]), 2)
    with pytest.raises(Stopped):
        torn.refresh_refined()
    stopped.update()
    assert state(stopped) == state(calm)


def test_totals_read_the_changes_they_lack_and_only_once(spark, tmp_path):
    calm, run = layers_at(spark, tmp_path / "calm"), layers_at(spark, tmp_path / "run")
    for r in (calm, run):
        for rows in BATCHES[:2]:
            r.run_batch(messages(spark, rows))
        r.ingest(messages(spark, BATCHES[2]))
        r.refresh_refined()
    calm.refresh_totals()
    spoiled = []

    def spoil(batch):
        for file in (tmp_path / "run" / "_changes" / f"batch={batch}").rglob("*.parquet"):
            file.write_text("no table, made up for the test: reading it fails")
            spoiled.append(batch)

    class Spoiling(LayeredRun):
        def wrote(self, what):
            if what == "added (3, 0)":
                spoil(3)

    spoil(2)
    layers_at(spark, tmp_path / "run", Spoiling).refresh_totals()
    assert set(spoiled) == {2, 3} and state(run) == state(calm)


def test_partitions_lost_while_being_replaced_come_back(spark, tmp_path):
    calm, run = layers_at(spark, tmp_path / "calm"), layers_at(spark, tmp_path / "hurt")
    for r in (calm, run):
        for rows in BATCHES[:2]:
            r.run_batch(messages(spark, rows))
        r.ingest(messages(spark, BATCHES[2]))
    calm.update()

    class Hurt(LayeredRun):
        def wrote(self, what):
            if what in ("refined (3, 0)", "totals (3, 0)"):  # the process ends before the new files of a partition are in place
                table = self.paths.silver if what.startswith("refined") else self.paths.gold
                shutil.rmtree(os.path.join(table, "date=20300104"))
                raise Stopped

    for step in ("refresh_refined", "refresh_totals"):
        with pytest.raises(Stopped):
            getattr(layers_at(spark, tmp_path / "hurt", Hurt), step)()
        getattr(run, step)()
    assert state(run) == state(calm)


def test_backfill_gives_the_full_rebuild_and_then_rests(spark, tmp_path):
    run = layers_at(spark, tmp_path / "run")
    for rows in BATCHES:
        run.run_batch(messages(spark, rows))
    before = {(r.item, r.inventory_time): r for r in L.read_silver(spark, run.paths.silver).collect()}
    written = {(r.item, r.inventory_time): r for r in run.backfill().collect()}
    rebuilt = L.silver_full_rebuild(L.read_bronze(spark, run.paths.bronze), str(tmp_path / "readings"))
    want = {(r.item, r.inventory_time): r for r in rebuilt.collect()}
    assert sorted(map(str, L.read_silver(spark, run.paths.silver).collect())) == sorted(map(str, want.values()))
    assert sorted(map(str, L.read_gold(spark, run.paths.gold).collect())) == sorted(map(str, L.daily_totals(rebuilt).collect()))
    assert set(written) == {k for k, r in want.items() if before.get(k) != r}
    assert all((r.action == "update") == (k in before) for k, r in written.items())
    assert run.backfill().count() == 0
    # Later batches go on from the repaired rows.
    run.run_batch(messages(spark, [(None, "TEA", "2030-01-05 09:00:00", 1), (None, "JAM", "2030-01-01 00:00:00", 1)]))
    assert [r.quantity for r in run.backfill().collect()] == [1]
    rebuilt = L.silver_full_rebuild(L.read_bronze(spark, run.paths.bronze), str(tmp_path / "again"))
    assert sorted(map(str, L.read_silver(spark, run.paths.silver).collect())) == sorted(map(str, rebuilt.collect()))


def test_wrong_totals_are_found_and_only_they_are_repaired(spark, tmp_path):
    run = layers_at(spark, tmp_path / "run")
    stored = [("MILK", "20300101", 99, None), ("TEA", "20300101", 1, None), ("TEA", None, 5, None)]
    partitioned_write(spark.createDataFrame(stored, L.GOLD_SCHEMA), run.paths.gold, L.GOLD_PARTITIONS, mode="overwrite")
    run.run_batch(messages(spark, BATCHES[0]))
    totals = {(r.item, r.date): r.total_quantity for r in L.read_gold(spark, run.paths.gold).collect()}
    assert totals == {("MILK", "20300101"): 99, ("TEA", "20300101"): 12, ("TEA", None): 5}  # seeding replaces only its own groups
    run.ingest(messages(spark, BATCHES[1]))
    run.refresh_refined()
    found = {(r.item, r.date): (r.status, r.difference) for r in run.reconcile_totals().collect()}
    assert found == {("MILK", "20300101"): ("extra", None), ("TEA", None): ("extra", None), ("TEA", "20300101"): ("wrong", 5),
                     ("TEA", "20300109"): ("missing", None), ("JAM", "20300101"): ("missing", None), ("JAM", "20300102"): ("missing", None),
                     ("JAM", "20300103"): ("missing", None), ("RICE", "20300101"): ("missing", None)}
    run.repair_totals()
    assert {r.status for r in run.reconcile_totals().collect()} == {"match"}
    done = state(run)
    run.repair_totals()
    run.update()
    assert state(run) == done


@pytest.mark.parametrize("files", [1, 5])
def test_streamed_batches_of_any_size_give_the_same_tables(spark, tmp_path, files):
    calm, run = layers_at(spark, tmp_path / "calm"), layers_at(spark, tmp_path / "run")
    for rows in BATCHES:
        batch = messages(spark, rows)
        calm.run_batch(batch)
        batch.repartition(files).write.mode("append").parquet(str(tmp_path / "topic"))
        topic = spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "topic"))
        refresh_from_topic(run, topic, str(tmp_path / "checkpoint"), interval="0 seconds")
    assert state(run) == state(calm)


def test_an_empty_batch_changes_nothing(spark, tmp_path):
    run = layers_at(spark, tmp_path / "run")
    run.run_batch(messages(spark, BATCHES[0]).limit(0))
    run.run_batch(messages(spark, BATCHES[0]).limit(0))
    assert state(run) == [[], [], []] and run.backfill().count() == 0
