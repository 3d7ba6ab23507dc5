"""Row-level mutations as DataFrame -> DataFrame operators returning the next table state.

Plain Parquet has no UPDATE, DELETE or MERGE, so each mutation computes the table's
next state with one plan (a projection, a filter or a join with presence markers);
the caller stores that state as a new version.  Match detection uses marker columns,
never NULL payloads, and NULL keys never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def update_where(target: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Assign expressions over the old row where ``cond`` is true; NULL counts as false.

    All assignments see the old row only (one projection).
    """
    hit = F.coalesce(cond, F.lit(False))
    return target.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
                           else F.col(c) for c in target.columns])


def delete_where(target: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return target.filter(~F.coalesce(cond, F.lit(False)))


def latest_per_key(source: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One source row per non-NULL key, the first under ``order`` (rows with a NULL key kept as they are)."""
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    w = Window.partitionBy(*keys).orderBy(*order)
    keyed = (source.filter(has_key).withColumn("_rank", F.row_number().over(w))
             .filter(F.col("_rank") == 1).drop("_rank"))
    return keyed.unionByName(source.filter(~has_key))


def _key_match(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col("_t_" + k) == F.col("_s_" + k))
    return cond


def merge_upsert(target: DataFrame, source: DataFrame, on: list[str], update: list[str],
                 insert: list[str] | None = None) -> DataFrame:
    """MERGE: matched target rows take the source's ``update`` columns; unmatched source rows are inserted.

    ``source`` must hold at most one row per key (see ``latest_per_key``); a target key
    may occur several times and each occurrence is updated.  Unmatched target rows stay.
    """
    cols = target.columns
    insert = insert or cols
    t = target.select(*[F.col(c).alias("_t_" + c) for c in cols], F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias("_s_" + c) for c in source.columns], F.lit(True).alias("_in_s"))
    j = t.join(s, _key_match(on), "full_outer")
    in_t, in_s = F.col("_in_t").isNotNull(), F.col("_in_s").isNotNull()

    def value(c: str) -> Column:
        t_val, s_val = F.col("_t_" + c), F.col("_s_" + c) if c in source.columns else F.lit(None)
        matched_val = s_val if c in update else t_val
        inserted_val = s_val if c in insert else F.lit(None)
        return F.when(in_t & in_s, matched_val).when(in_t, t_val).otherwise(inserted_val).cast(
            target.schema[c].dataType).alias(c)

    return j.select(*[value(c) for c in cols])


def merge_update_changed(target: DataFrame, source: DataFrame, on: list[str], changed: Column,
                         update: list[str], flag: str | None = None) -> DataFrame:
    """Update-only MERGE: matched rows where ``changed`` holds take the source's ``update`` columns.

    ``changed`` is written over ``_t_<col>`` (target) and ``_s_<col>`` (source) names.
    No row is inserted or deleted.  ``flag`` names an optional boolean column marking
    the rewritten rows.
    """
    cols = target.columns
    t = target.select(*[F.col(c).alias("_t_" + c) for c in cols])
    s = source.select(*[F.col(c).alias("_s_" + c) for c in source.columns], F.lit(True).alias("_in_s"))
    j = t.join(s, _key_match(on), "left")
    hit = F.col("_in_s").isNotNull() & F.coalesce(changed, F.lit(False))
    out = [F.when(hit, F.col("_s_" + c)).otherwise(F.col("_t_" + c)).cast(target.schema[c].dataType).alias(c)
           if c in update else F.col("_t_" + c).alias(c) for c in cols]
    if flag:
        out.append(hit.alias(flag))
    return j.select(*out)


def merge_insert_missing(target: DataFrame, source: DataFrame, on: list[str]) -> DataFrame:
    """Insert-only MERGE: add source rows whose key the target lacks (NULL keys never match)."""
    missing = source.join(target.select(*on).distinct(), on, "left_anti")
    return target.unionByName(missing.select(*target.columns))


def same_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Rows of ``left`` with (``how='left_semi'``) or without (``'left_anti'``) equal ``keys`` in ``right``; NULL equals NULL."""
    other = right.select(*[F.col(k).alias("_of_" + k) for k in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col("_of_" + k))
    return left.join(other, cond, how)


def replace_rows(table: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """``table`` with the rows of ``changed`` in place of those with the same keys; NULL equals NULL."""
    return same_keys(table, changed, keys, "left_anti").unionByName(changed.select(*table.columns))
