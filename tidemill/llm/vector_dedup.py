"""Near-duplicate vectors by cosine, found through a pivot-permutation index.

A few of the vectors serve as pivots.  Every vector is described by its nearest
pivots in order and listed under each of them.  Vectors of one label that meet
in a list and share enough pivots are compared; a pair that meets in several
lists counts in the list of its first shared pivot alone.  Long lists are cut
into blocks, and blocks compared two by two.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tidemill.llm.components import components
from tidemill.session import materialize

LEAST_COSINE = 0.93
#: Pivots per vector, and how many of them two similar vectors share (all, if there are fewer).
#: Of random pairs in 64 dimensions at a cosine of just 0.93, over 99 in 100 do.
NEAREST, SHARED = 8, 2
#: Pivots grow with the square root of the vectors between these bounds, so that lists grow no faster.
FEWEST_PIVOTS, MOST_PIVOTS = 64, 4096
PIVOT_COSINE = 0.8
#: Vectors of a list that are compared in one go.
BLOCK = 2000


def permutations(vectors: np.ndarray, pivots: np.ndarray, nearest: int = NEAREST) -> np.ndarray:
    """The numbers of the nearest pivots of each unit vector, the nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest]


def _pivots(nodes: DataFrame) -> np.ndarray:
    """Unit vectors chosen by a hash, none close to another: copies of one would tell similar vectors apart."""
    n = int(min(MOST_PIVOTS, max(FEWEST_PIVOTS, 4 * nodes.count() ** 0.5)))
    rows = nodes.orderBy(F.xxhash64("node"), "node").limit(n).select("unit").collect()
    size = max((len(r.unit) for r in rows), default=1)
    units = np.array([np.r_[r.unit, np.zeros(size - len(r.unit))] for r in rows]).reshape(-1, size)
    apart: list[int] = []
    for i, u in enumerate(units):
        if (units[apart] @ u < PIVOT_COSINE).all():
            apart.append(i)
    return units[apart]


def _listed(nodes: DataFrame, pivots: np.ndarray) -> DataFrame:
    shared = nodes.sparkSession.sparkContext.broadcast(pivots)

    def describe(batches):
        for rows in batches:
            p = shared.value
            size = p.shape[1]
            units = np.array([np.r_[u, np.zeros(max(0, size - len(u)))][:size] for u in rows["unit"]]).reshape(-1, size)
            yield rows.assign(near=list(permutations(units, p)))

    return nodes.mapInPandas(describe, StructType([*nodes.schema.fields, StructField("near", ArrayType(LongType()))]))


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within a block of a list, or between two: per vector how many, and one it is joined to."""
    first = rows.iloc[0]
    near = np.array(rows["near"].tolist())
    marks = np.zeros((len(rows), int(near.max()) + 1), np.float32)
    np.put_along_axis(marks, near, 1, axis=1)
    units = np.array(rows["unit"].tolist())
    linked = (marks @ marks.T >= min(SHARED, near.shape[1])) & (marks[:, : first["pivot"]] @ marks[:, : first["pivot"]].T == 0) & (units @ units.T >= LEAST_COSINE)
    np.fill_diagonal(linked, False)
    if first["low"] != first["high"]:
        own = rows["block"].to_numpy()
        linked &= own[:, None] != own[None, :]
    # The smallest place that links reach inside this block stands for all of them.
    at = np.arange(len(rows))
    while True:
        least = np.minimum(at, np.where(linked, at[None, :], len(at)).min(axis=1))
        least = least[least]
        if (least == at).all():
            break
        at = least
    some = np.flatnonzero(linked.any(axis=1))
    node = rows["node"].to_numpy()
    return pd.DataFrame({"node": node[some], "joined": node[at[some]], "n": linked[some] @ rows["copies"].to_numpy()})


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """Each vector's links and group: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id, embedding and label.  Vectors are linked if their
    labels and lengths are equal and their cosine, in double precision, is at
    least 0.93.  A null label, a null or empty vector, one of zeros or one that
    holds a null or a value that isn't finite links with nothing.  Equal
    vectors are compared once and count as often as they occur.  A group is
    what links reach; its smallest vec_id names it and is kept.
    """
    cells = F.col("embedding").cast("array<double>")
    squares = F.aggregate("cells", F.lit(0.0), lambda a, x: a + x * x)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", cells.alias("cells"))
    # A null makes the sum null, and what isn't finite makes it NaN or infinite.
    rows = rows.withColumn("norm", F.sqrt(squares)).withColumn("valid", F.coalesce(F.col("label").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf")), F.lit(False)))
    rows = materialize(rows.select("vec_id", "label", "cells", "norm", F.when(F.col("valid"), F.xxhash64("label", "cells")).alias("node")))
    nodes = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first(F.struct("label", F.size("cells").alias("size"))).alias("kind"), F.first(F.transform("cells", lambda x: x / F.col("norm"))).alias("unit"))
    nodes = materialize(nodes)
    pivots = _pivots(nodes)
    entries = materialize(_listed(nodes, pivots)).withColumn("pivot", F.explode("near"))
    sizes = entries.groupBy("kind", "pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    blocked = entries.join(sizes, ["kind", "pivot"]).withColumn("block", F.pmod("node", "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    paired = blocked.select("kind", "pivot", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "near", "unit")
    links = materialize(paired.groupBy("kind", "pivot", "low", "high").applyInPandas(_compare, "node long, joined long, n long"))
    groups = components(links.select("node", "joined"))
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    named = rows.select("vec_id", "node").join(nodes.select("node", "copies"), "node", "left").join(counts, "node", "left").join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    least = named.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    found = named.join(least, "component", "left").withColumn("component_id", F.coalesce("least", "vec_id"))
    return found.select("vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
