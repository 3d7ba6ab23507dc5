"""Connected components of a link table, as repeated joins that shrink it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.frames import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (columns ``a``, ``b``): the smallest node it can reach.

    Each round maps every node to its smallest neighbour (or itself) and renames the ends
    of all links, until no link joins two different nodes.  With names in random order
    a round removes a constant share of the nodes.  The rounds' mappings, chained, give the
    roots.  Every table stays distributed; the driver only learns whether links remain.
    """
    links = stored(links.filter("a <> b").select("a", "b"), "links")
    steps = []
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy("a").agg(F.min("b").alias("low"))
                          .select(F.col("a").alias("node"), F.least("a", "low").alias("root")), "link-roots")
        steps.append(step)
        left = step.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        links = stored(links.join(left, "a").join(right, "b").filter("ra <> rb")
                            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps[0]
    for step in steps[1:]:
        onward = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return roots
