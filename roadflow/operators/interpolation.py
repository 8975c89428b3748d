"""Traffic factors of unmeasured road edges, interpolated from the edges around them.

An unmeasured edge's factor is the mean of its neighbours' factors, so all of them together solve a system of
linear equations. The map is cut into cells; each round solves every cell exactly for the factors that the
cells around it had before. This is done twice, from below and from above: starting at the least and the greatest
measured factor, the two solutions can only close in on the true one, and their distance is a proof of how
near they are. The cells of every other round are shifted by half a cell, so the borders of one round, where factors
lag behind, lie inside the cells of the next.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.operators.routing import grid_cells
from roadflow.session import stage

TOLERANCE = 0.001
#: A cell's edges, some four for each node, are solved as one dense system.
CELL_NODES = 512
MAX_ROUNDS = 10_000
SOLVED = "cell long, other long, u long, v long, key int, measured boolean, low double, high double"


def _solve(edges: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
    """Factors of the cell's unmeasured edges for the sums of factors that edges of other cells have at its nodes."""
    n = len(edges)
    nodes, at = np.unique(np.concatenate((edges["u"], edges["v"])), return_inverse=True)
    touches = np.zeros((n, len(nodes)))
    touches[np.arange(n), at[:n]] = touches[np.arange(n), at[n:]] = 1
    beside = np.minimum(touches @ touches.T, 1)
    np.fill_diagonal(beside, 0)
    outer = np.zeros((len(nodes), 3))
    outer[np.searchsorted(nodes, around["node"])] = around[["edges", "low", "high"]]
    outer = touches @ outer
    known = edges["measured"].to_numpy()
    values = edges[["low", "high"]].to_numpy(copy=True)
    sums = beside[~known][:, known] @ values[known] + outer[~known, 1:]
    system = np.diag(beside[~known].sum(axis=1) + outer[~known, 0]) - beside[~known][:, ~known]
    values[~known] = np.linalg.solve(system, sums)
    return edges.assign(low=values[:, 0], high=values[:, 1])


def interpolate_factors(edges: DataFrame, nodes: DataFrame, tolerance: float = TOLERANCE, cell_nodes: int = CELL_NODES) -> DataFrame:
    """``u, v, key, measured, factor`` for ``edges`` with the same columns, whose factor counts where ``measured``.

    Edges are neighbours if they share a node, whatever their direction, and each counts once. Measured edges keep
    their factor; the others are within ``tolerance`` of the exact solution. The edges must form one connected
    graph. Without any measured edge all factors are 1.
    """
    least, greatest = edges.where("measured").agg(F.min("factor"), F.max("factor")).first()
    if least is None:
        return edges.select("u", "v", "key", "measured", F.lit(1.0).alias("factor"))
    cells = grid_cells(nodes, cell_nodes).join(
        grid_cells(nodes, cell_nodes, shift=0.5).withColumnRenamed("cell", "other"), "node").withColumnRenamed("node", "_node")
    # Edges between the same two nodes lie in one cell, so an edge of another cell shares one node at most.
    placed = edges.join(cells, F.least("u", "v") == F.col("_node"))
    solved = stage(placed.select("cell", "other", "u", "v", "key", "measured", *(
        F.when(F.col("measured"), F.col("factor")).otherwise(F.lit(start)).alias(end)
        for end, start in (("low", least), ("high", greatest)))), "edge_factors")
    parts = 2 * int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for _ in range(MAX_ROUNDS):
        own = solved.select("cell", "low", "high", F.explode(F.array_distinct(F.array("u", "v"))).alias("node")).groupBy("node", "cell").agg(
            F.count(F.lit(1)).alias("edges"), F.sum("low").alias("low"), F.sum("high").alias("high"))
        at_node = Window.partitionBy("node")
        around = own.select("cell", "node", *((F.sum(c).over(at_node) - F.col(c)).alias(c) for c in ("edges", "low", "high"))).where("edges > 0")
        solved = stage(solved.repartition(parts, "cell").groupBy("cell").cogroup(around.repartition(parts, "cell").groupBy("cell")).applyInPandas(
            _solve, SOLVED), "edge_factors")
        if solved.agg(F.max(F.col("high") - F.col("low"))).first()[0] <= 2 * tolerance:
            return solved.select("u", "v", "key", "measured", ((F.col("low") + F.col("high")) / 2).alias("factor"))
        solved = solved.select(F.col("other").alias("cell"), F.col("cell").alias("other"), *solved.columns[2:])
    raise RuntimeError("the factors did not converge; are the edges one connected graph?")
