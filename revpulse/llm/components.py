"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revpulse.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root``: for each node of ``edges`` (``a, b``), the smallest node it is connected with.

    Alternates two steps. Every node first links its larger neighbours to its
    smallest one, then does so with the smaller neighbours. Each keeps the
    components and makes paths shorter, until every node links to its root. The
    number of links never grows, and a node of many links is summed in parts.
    """
    def hooked(links: DataFrame, large: bool) -> DataFrame:
        """``links`` are directed: u, v. ``large``: move only neighbours above u."""
        least = stored(links.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "component_minima")
        moved = links.join(least, "u")
        if large:
            moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        else:
            moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
                least.select("u", F.col("m").alias("v")))
        return stored(moved.where("u != v").distinct(), "component_links")

    down = stored(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
                  "component_links")
    state = None
    while True:
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        down = hooked(hooked(both, True), False)
        now = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return down.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
