"""Connected components of a link table, however long its chains and however many links one node has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.text import gathered
from tidemill.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours, linked to its smallest one instead."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select("low", "least")
    return moved.union(least).toDF("high", "low").distinct()


def _mark(links: DataFrame) -> tuple[int, int | None]:
    """Equal for equal link tables."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())


def components(links: DataFrame) -> DataFrame:
    """node, component: each linked node with the smallest node it can reach.

    ``links`` has two columns of the same integer type; direction, repeats and
    self-links don't matter, links with a null are left out.  The rounds grow
    with the logarithm of the longest chain; each is cut from its lineage.
    """
    a, b = (F.col(c) for c in links.columns)
    links = materialize(links.where((a != b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    before = _mark(links)
    while before[0]:
        links = gathered(links, before[0])
        links = materialize(gathered(_small_star(gathered(_large_star(links), before[0])), before[0]))
        now = _mark(links)
        if now == before:
            break
        before = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(links.select("low", "low").distinct())
