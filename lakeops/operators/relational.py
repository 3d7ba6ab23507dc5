"""Relational building blocks of the inventory layers: marks, joins, totals and windows.

Each operator is a small DataFrame composition.  Per-key results are computed as
partial aggregates (map-side combine) rather than windows over whole keys, so a key
holding a large share of the rows does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeops.session import shared_root


def high_water_mark(rows: DataFrame, keys: list[str], time_col: str, out_col: str = "mark_time") -> DataFrame:
    """Latest non-NULL time per key; keys whose times are all NULL are absent."""
    return (rows.filter(F.col(time_col).isNotNull())
                .groupBy(*keys).agg(F.max(time_col).alias(out_col)))


def rows_after_mark(rows: DataFrame, marks: DataFrame, keys: list[str], time_col: str,
                    mark_col: str = "mark_time") -> DataFrame:
    """Rows strictly newer than their key's mark; keys without a mark drop out."""
    return rows.join(marks, on=keys, how="inner").filter(F.col(time_col) > F.col(mark_col))


def rows_for_new_keys(rows: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key never occurs in ``known`` (an anti join)."""
    return rows.join(known.select(*keys).distinct(), on=keys, how="left_anti")


def exact_sum(qty_col: str) -> Column:
    """Sum of whole numbers that may leave the 64-bit range on the way."""
    return F.sum(F.col(qty_col).cast("decimal(20,0)"))


def totals_per_group(rows: DataFrame, keys: list[str], qty_col: str, time_col: str,
                     total_col: str = "total_quantity", last_col: str = "last_updated_at") -> DataFrame:
    """Sum of non-NULL quantities and latest time per group; NULL keys form groups.

    A total beyond 64 bits is NULL.
    """
    return rows.groupBy(*keys).agg(exact_sum(qty_col).try_cast("bigint").alias(total_col),
                                   F.max(time_col).alias(last_col))


def running_sum_from_newest(rows: DataFrame, keys: list[str], time_col: str, qty_col: str,
                            out_col: str = "running_quantity", max_col: str = "max_time") -> DataFrame:
    """Per row, the sum of quantities of its group at or after its time (ties share it).

    Quantities are first summed per distinct (group, time) with a partial aggregate,
    the running sum runs over those sums, and the result joins back on
    (group, time) with NULL-safe keys.
    """
    per_time = rows.groupBy(*keys, time_col).agg(exact_sum(qty_col).alias("_at_time"))
    newest_first = (Window.partitionBy(*keys).orderBy(F.col(time_col).desc())
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(*keys)
    running = (per_time.withColumn(out_col, F.sum("_at_time").over(newest_first).try_cast("bigint"))
                       .withColumn(max_col, F.max(time_col).over(whole))
                       .drop("_at_time"))
    cols = keys + [time_col]
    running = running.select(*[F.col(c).alias("_r_" + c) for c in cols], out_col, max_col)
    on = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col("_r_" + c))
        on = term if on is None else on & term
    return rows.join(running, on=on, how="inner").select(*rows.columns, out_col, max_col)


def latest_per_group(rows: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """One row per group: the greatest ``order`` tuple (NULL lowest), with ``carry`` columns.

    A ``max`` over a struct is a partial aggregate, so hot groups combine map-side.
    """
    key = F.struct(*[x for c in order for x in (F.col(c).isNotNull().alias(c + "_set"), F.col(c))],
                   *[F.col(c) for c in carry])
    best = rows.groupBy(*keys).agg(F.max(key).alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(c).alias(c) for c in order + carry])


def top_row_per_key(rows: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row per key under ``order`` (column expressions with direction).

    ``row_number() == 1`` is planned as a window group limit, which also trims each
    input partition before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def first_n_sorted(rows: DataFrame, order: list, n: int, pos_col: str = "pos") -> DataFrame:
    """First ``n`` rows under ``order`` with their 1-based position (a top-k, not a full sort)."""
    top = rows.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(pos_col, F.row_number().over(w).cast("int"))


def sort_with_position(rows: DataFrame, order: list, pos_col: str = "pos") -> DataFrame:
    """Every row with its 1-based position in a total order, computed in parallel.

    The rows are range-partitioned and sorted; per-partition counts (one small row per
    partition) give each partition's offset, so no single task sees all rows.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_rows.withColumn("_part", F.spark_partition_id()).withColumn(
        "_in_part", F.monotonically_increasing_id())
    # Positions depend on partition ids and row order, so pin them in the shared checkpoint.
    shared_root(rows.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_in_part").alias("_first"))
    offsets = counts.withColumn("_offset", F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(pos_col, (F.coalesce(F.col("_offset"), F.lit(0))
                                        + F.col("_in_part") - F.col("_first") + 1).cast("bigint"))
                  .drop("_part", "_in_part", "_n", "_first", "_offset"))


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Union keeping duplicates, matching columns by name in the first frame's order."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
