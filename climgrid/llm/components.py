"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgrid.llm.texts import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (numeric columns ``a`` and ``b``).

    Returns ``node`` and ``component``, the smallest node it is connected to.
    Each pass hangs neighbours onto the smallest node around, first from the
    larger side and then from the smaller one, until every component is a star.
    No neighbourhood is ever collected: minima are aggregated and joined back.
    """
    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").distinct()

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        """Hang each node's larger (or smaller) neighbours onto its smallest one."""
        both = pairs.select("a", "b").union(pairs.select("b", "a")).toDF("a", "b")
        if not larger:
            both = both.where("b < a")
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("low")).select(
            "of", F.least("of", "low").alias("low"))
        joined = both.join(least, F.col("a") == F.col("of"))
        if larger:
            return linked(joined.where("b > a").select(F.col("b").alias("a"),
                                                       F.col("low").alias("b")))
        return linked(joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(least.select("of", "low")))

    def tangled(pairs: DataFrame) -> bool:
        """Whether some node has two links upwards, or links both ways."""
        ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(
            pairs.select(F.col("b"), F.lit(0)).distinct())
        return not ends.groupBy("node").count().where("count > 1").isEmpty()

    edges = cut_lineage(linked(edges.select(F.greatest("a", "b").alias("a"),
                                            F.least("a", "b").alias("b"))))
    while tangled(edges):
        edges = cut_lineage(star(star(edges, larger=True), larger=False))
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
