"""Connected components of a link table, computed by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.staging import staged


def _lowest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour or itself; partial minima keep popular nodes cheap."""
    return links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def _is_flat(links: DataFrame) -> bool:
    """Whether every node hangs directly below a node that hangs below none."""
    twice = links.groupBy("u").agg(F.count("*").alias("n")).where("n > 1").select("u")
    chained = links.select(F.col("v").alias("u")).join(links.select("u"), "u", "left_semi")
    return twice.unionAll(chained).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: the smallest node that its links reach.

    ``links`` has two columns of comparable ids; direction, repeats and loops do not matter, and
    links with a NULL end are ignored. Returns ``(node, component)`` for every node that is linked
    with another one; an empty link table gives an empty result. Alternates between linking larger
    neighbours and smaller neighbours to a node's smallest one, which ends after a number of passes
    that grows with the logarithm of the longest path. Each pass is written to the shared folder.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = staged(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where((a != b)).distinct(),
        "links",
    )
    while not _is_flat(links):
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.where("v > u").join(_lowest(both), "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = staged(large.distinct(), "links")
        low = _lowest(large)
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        links = staged(small.unionAll(low.select("u", F.col("m").alias("v"))).distinct(), "links")
    roots = links.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
