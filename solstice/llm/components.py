"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solstice.llm.texts import saved


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of ``edges`` (columns a, b).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. Each step is two grouped joins over the edges, whose number
    never grows; the number of steps grows with the logarithm of the longest path. Self loops and rows
    with a null are ignored; no edges give no rows.
    """
    forest = saved(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct(), "edges")
    state = None
    while True:
        found = forest.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)")).alias("s")).first()
        if tuple(found) == state or found["n"] == 0:
            return forest.select(F.col("v").alias("node"), F.col("m").alias("component")).unionAll(
                forest.select("m", "m").distinct().toDF("node", "component"))
        state = tuple(found)
        both = forest.select(F.col("v").alias("u"), F.col("m").alias("w")).unionAll(forest.select("m", "v"))
        least = both.groupBy("u").agg(F.min("w").alias("w")).select(F.col("u").alias("__u"), F.least("u", "w").alias("m"))
        large = both.filter("w > u").join(least, F.col("u") == F.col("__u")).select(F.col("w").alias("v"), "m").distinct()
        lower = large.groupBy("v").agg(F.min("m").alias("m")).select(F.col("v").alias("__v"), F.col("m").alias("least"))
        joined = large.join(lower, F.col("v") == F.col("__v"))
        small = joined.select("v", F.col("least").alias("m")).unionAll(joined.filter("m <> least").select(F.col("m").alias("v"), F.col("least").alias("m")))
        forest = saved(small.distinct(), "edges")
