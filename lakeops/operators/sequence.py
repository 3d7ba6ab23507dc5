"""Order-dependent operators that stay parallel when one group holds most rows.

``next_in_order`` is ``lead`` within a group, but the window never sees a whole
group at once: rows are cut into buckets along the order (time truncated to a unit;
rows without a time are bucketed by their tie value), each bucket gets a sentinel
row carrying the first value of the next non-empty bucket, and ``lead`` runs per
bucket.  Only the small table of bucket heads is ordered per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BT, _BQ, _SENT = "_bucket_time", "_bucket_tie", "_is_sentinel"


def next_in_order(df: DataFrame, group_cols: list[str], time_col: str, tie_col: str,
                  out_col: str, bucket_unit: str = "minute") -> DataFrame:
    """Add ``out_col``: ``tie_col`` of the following row in the group.

    Rows are ordered by ``time_col`` then ``tie_col``, both ascending with NULL first.
    The last row of a group gets NULL.  Rows equal in both order columns are
    interchangeable, as in any ``lead`` over a non-unique order.
    """
    t, q = F.col(time_col), F.col(tie_col)
    unit_end = {"minute": 16, "hour": 13, "day": 10}[bucket_unit]  # in the text of a timestamp, which no session zone changes
    rows = (df.withColumn(_BT, F.substring(t.cast("string"), 1, unit_end))
              .withColumn(_BQ, F.when(t.isNull(), q))
              .withColumn(_SENT, F.lit(0)))
    bucket = group_cols + [_BT, _BQ]

    # First value of each bucket, in the group order: a partial aggregate.
    head_key = F.struct(t.isNotNull().alias("t_set"), t.alias("t"),
                        q.isNotNull().alias("q_set"), q.alias("q"))
    heads = rows.groupBy(*bucket).agg(F.min(head_key).getField("q").alias("_head"))
    by_group = Window.partitionBy(*group_cols).orderBy(F.col(_BT).asc_nulls_first(),
                                                       F.col(_BQ).asc_nulls_first())
    sentinels = (heads.withColumn("_has_next", F.lead(F.lit(True)).over(by_group))
                      .withColumn(tie_col, F.lead("_head").over(by_group))
                      .filter(F.col("_has_next"))
                      .select(*bucket, tie_col, F.lit(1).alias(_SENT)))

    within = Window.partitionBy(*bucket).orderBy(F.col(_SENT), t.asc_nulls_first(), q.asc_nulls_first())
    joined = rows.unionByName(sentinels, allowMissingColumns=True)
    return (joined.withColumn(out_col, F.lead(tie_col).over(within))
                  .filter(F.col(_SENT) == 0)
                  .drop(_BT, _BQ, _SENT))
