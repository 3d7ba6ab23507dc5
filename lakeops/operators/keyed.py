"""Keyed tables with a commit log: precombine, upsert, delete, time travel and incremental reads.

A keyed table's record is identified by a record key within a partition path.  Each
commit writes rows (upserts or deletes) stamped with its commit instant; within a
commit the row with the greatest ordering value (NULL lowest), then the greatest
write id, wins, and the winner replaces the stored record whole or, for a delete,
removes it.  The state as of any instant is therefore one partial aggregate over the
log: per record, the greatest (commit instant, ordering value, write id) row, kept
unless it is a delete.  No commit-by-commit loop and no window over a whole key.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeops.operators.relational import latest_per_group

COMMIT_FORMAT = "%Y%m%d%H%M%S"
DELETE = "delete"


def has_keys(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def accepted(log: DataFrame, keys: list[str]) -> DataFrame:
    """Log rows with every key set; rows with a NULL key are rejected."""
    return log.filter(has_keys(keys))


def precombine(rows: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """Per key, the row greatest in ``order`` (NULL lowest), with ``carry`` columns."""
    return latest_per_group(rows, keys, order, carry)


def state_as_of(log: DataFrame, keys: list[str], commit_col: str, ts_col: str, tiebreak: str,
                op_col: str, payload: list[str], upto: str | None = None, after: str | None = None) -> DataFrame:
    """Live records after replaying commits up to ``upto`` (inclusive), one row per key.

    With ``after``, only records last written later than that instant; since later rows
    alone decide these, earlier ones are not read.  The result has the keys, ``payload`` and ``_commit_time`` (the instant of the
    record's last write).
    """
    rows = accepted(log, keys)
    if upto is not None:
        rows = rows.filter(F.col(commit_col) <= F.lit(upto))
    if after is not None:
        rows = rows.filter(F.col(commit_col) > F.lit(after))
    carry = [c for c in payload if c != ts_col] + [op_col]
    won = precombine(rows, keys, [commit_col, ts_col, tiebreak], carry)
    live = won.filter(F.col(op_col) != DELETE)
    return live.select(*keys, *payload, F.col(commit_col).alias("_commit_time"))


def nth_instant(log: DataFrame, commit_col: str, version: int) -> str | None:
    """The commit instant with 0-based rank ``version``, None if there are fewer."""
    found = log.select(commit_col).filter(F.col(commit_col).isNotNull()).distinct().orderBy(commit_col).offset(version).first()
    return found[0] if found else None


def next_instant(last: str | None) -> str:
    """The instant one second after ``last``, or a first one if nothing was committed yet."""
    if last is None:
        return "19700101000000"
    return (datetime.strptime(last, COMMIT_FORMAT) + timedelta(seconds=1)).strftime(COMMIT_FORMAT)


def commit_listing(snapshot: DataFrame, n: int = 50) -> DataFrame:
    """Distinct commit instants of live rows, oldest first, at most ``n``, with 1-based position."""
    first = snapshot.select("_commit_time").distinct().orderBy("_commit_time").limit(n)
    return first.select(F.row_number().over(Window.orderBy("_commit_time")).cast("int").alias("pos"),
                        F.col("_commit_time").alias("commit_time"))


def incremental_pull(snapshot: DataFrame, begin: str) -> DataFrame:
    """Latest image of records whose last write is after ``begin`` (exclusive); deletes never appear."""
    return snapshot.filter(F.col("_commit_time") > F.lit(begin))


def changes_between(log: DataFrame, keys: list[str], commit_col: str, ts_col: str, tiebreak: str, op_col: str,
                    value_col: str, begin: str, end: str) -> DataFrame:
    """Records whose last-write commit differs between the states as of two instants: insert, update or delete.

    Both states come from one partial aggregate over the log.
    """
    order = F.struct(F.col(commit_col), F.col(ts_col).isNotNull().alias("has_ts"), F.col(ts_col), F.col(tiebreak),
                     F.col(op_col), F.col(value_col))
    won = accepted(log, keys).filter(F.col(commit_col) <= F.lit(max(begin, end))).groupBy(*keys).agg(*[
        F.max(F.when(F.col(commit_col) <= F.lit(at), order)).alias(name) for name, at in (("_a", begin), ("_b", end))])
    live = won.select(*keys, *[F.when(F.col(f"{s}.{op_col}") != DELETE, F.col(s)).alias(s) for s in ("_a", "_b")])
    old, new = F.col(f"_a.{commit_col}"), F.col(f"_b.{commit_col}")
    change = F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    return live.filter(~old.eqNullSafe(new)).select(
        *keys, change.alias("change"), F.col(f"_a.{value_col}").alias(value_col + "_before"),
        F.col(f"_b.{value_col}").alias(value_col + "_after"), old.alias("commit_before"), new.alias("commit_after"))


def commit_history(log: DataFrame, keys: list[str], commit_col: str, op_col: str) -> DataFrame:
    """One row per (commit, operation): 0-based version, rows written and rows rejected for NULL keys."""
    per = log.groupBy(commit_col, op_col).agg(F.count(F.lit(1)).alias("rows_written"),
                                              F.count(F.when(~has_keys(keys), 1)).alias("rejected"))
    versions = (per.select(commit_col).distinct()
                .withColumn("version", (F.dense_rank().over(Window.orderBy(commit_col)) - 1).cast("bigint")))
    return per.join(versions, commit_col).select("version", commit_col, op_col, "rows_written", "rejected")


def winners_per_commit(log: DataFrame, keys: list[str], commit_col: str, ts_col: str, tiebreak: str, carry: list[str]) -> DataFrame:
    """The row that counts of each record and commit."""
    return precombine(accepted(log, keys), [*keys, commit_col], [ts_col, tiebreak], carry)


def record_history(winners: DataFrame, keys: list[str], commit_col: str, op_col: str) -> DataFrame:
    """Every image a record had, with the commits ``valid_from`` and ``valid_to`` (exclusive, NULL if still live).

    The state as of any commit is then a range filter.  A window holds one record's
    winning rows, at most one per commit.
    """
    following = Window.partitionBy(*keys).orderBy(commit_col)
    rows = winners.withColumn("valid_to", F.lead(commit_col).over(following))
    return rows.filter(F.col(op_col) != DELETE).withColumnRenamed(commit_col, "valid_from").drop(op_col)


def valid_at(history: DataFrame, instant: str) -> DataFrame:
    """The records as of a commit, from their history."""
    return history.filter((F.col("valid_from") <= instant) & (F.col("valid_to").isNull() | (F.col("valid_to") > instant)))


def group_changes(winners: DataFrame, keys: list[str], group: str, commit_col: str, op_col: str, value_col: str) -> DataFrame:
    """What each commit adds to and takes from a group's live records: ``records``, ``valued`` (with a value) and ``value``.

    A rewritten record takes back its former value.  Deletes of absent records change nothing and
    give no row.  Values are summed as decimals, so that what is taken back leaves no rest.
    """
    earlier = Window.partitionBy(*keys).orderBy(commit_col)
    live, value = F.col(op_col) != DELETE, F.col(value_col).try_cast("decimal(38,10)")
    rows = winners.select(*keys, commit_col, live.alias("_live"), F.when(live, value).alias("_value"))
    rows = rows.withColumn("_old", F.lag(F.struct("_live", "_value")).over(earlier))
    was_live = F.coalesce(F.col("_old._live"), F.lit(False))
    rows = rows.filter(F.col("_live") | was_live)
    none = F.lit(0).cast("decimal(38,10)")
    return rows.groupBy(commit_col, group).agg(
        F.sum(F.col("_live").cast("bigint") - was_live.cast("bigint")).alias("records"),
        F.sum(F.col("_value").isNotNull().cast("bigint") - F.col("_old._value").isNotNull().cast("bigint")).alias("valued"),
        F.sum(F.coalesce("_value", none) - F.coalesce("_old._value", none)).alias("value"))
