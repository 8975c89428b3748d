"""Precomputed costs between the border nodes of map cells, and routing over them.

The map is cut into square cells, four of which make a cell of the next level, up to one cell for the whole
map. For every cell the least costs between its border nodes are stored, over ways that stay inside. A level's
costs follow from those of its four parts and the edges between these, so no search ever meets more nodes
than lie on the borders of four cells. A request climbs from both its ends to the level whose cell is the
whole map: the rounds grow with the logarithm of the map's extent, not with the length of the route.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadflow.operators import cellsearch
from roadflow.operators.routing import SEARCHES_PER_TASK, in_cells
from roadflow.session import stage

cloudpickle.register_pickle_by_value(cellsearch)

CELLS_PER_DEGREE = 20
COSTS = "weight string, cell long, src long, back boolean, node long, cost double, border boolean"
MATRIX = ("weight string, cell long, nodes array<long>, costs binary, borders array<long>, u array<long>, v array<long>, "
          "value array<double>")


@dataclass
class Overlay:
    """The stored levels: ``graphs`` to search, and ``costs`` between the border nodes of the smallest cells."""
    cells: DataFrame
    graphs: list[DataFrame]
    costs: DataFrame


def map_cells(nodes: DataFrame, per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """``(node, cell_lat, cell_lon)``: latitude and longitude times ``per_degree``, rounded down."""
    return nodes.select(F.col("id").alias("node"), F.floor(F.col("lat") * per_degree).alias("cell_lat"),
                        F.floor(F.col("lon") * per_degree).alias("cell_lon"))


def _numbered(cells: DataFrame) -> tuple[DataFrame, int]:
    """Cells counted from the map's corner, and the level at which one cell holds them all."""
    south, north, west, east = cells.agg(F.min("cell_lat"), F.max("cell_lat"), F.min("cell_lon"), F.max("cell_lon")).first()
    extent = max(north - south, east - west) if south is not None else 0
    return cells.select("node", (F.col("cell_lat") - F.lit(south or 0)).alias("y"), (F.col("cell_lon") - F.lit(west or 0)).alias("x")), extent.bit_length()


def _cell(level: int, y: str = "y", x: str = "x") -> Column:
    return F.shiftleft(F.shiftright(y, level), 32) + F.shiftright(x, level)


def _packed(arcs: DataFrame, borders: DataFrame) -> DataFrame:
    """One row per weight and cell with its arcs and border nodes."""
    ends = borders.groupBy("weight", "cell").agg(F.collect_list("node").alias("borders"))
    rows = arcs.groupBy("weight", "cell").agg(*(F.collect_list(c).alias(c) for c in ("u", "v", "value"))).join(
        ends, ["weight", "cell"], "full")
    return stage(rows.select("weight", "cell", *(F.coalesce(c, F.array().cast(dict(rows.dtypes)[c])).alias(c)
                                                 for c in ("u", "v", "value", "borders"))), "cell_graph")


def _search(starts: DataFrame, graph: DataFrame, task) -> DataFrame:
    """Runs ``task`` on the labels ``starts`` of every search in a cell, some searches at a time."""
    buckets = F.ceil(F.approx_count_distinct("src") / SEARCHES_PER_TASK)
    sized = starts.join(starts.groupBy("weight", "cell").agg(buckets.alias("_n")), ["weight", "cell"])
    rows = sized.withColumn("bucket", F.pmod(F.xxhash64("src"), F.col("_n"))).drop("_n")
    return stage(in_cells(rows, graph, task, COSTS), "cell_costs")


def build_overlay(weighted: DataFrame, nodes: DataFrame, per_degree: int = CELLS_PER_DEGREE) -> Overlay:
    """Stores all levels of the graph ``weighted(weight, u, v, value)``; edges without a value are no way."""
    spark = weighted.sparkSession
    cells, top = _numbered(map_cells(nodes, per_degree))
    cells = stage(cells, "map_cells")
    ends = [cells.select(F.col("node").alias(n), F.col("y").alias(f"{n}y"), F.col("x").alias(f"{n}x")) for n in "uv"]
    placed = stage(weighted.select("weight", "u", "v", "value").join(ends[0], "u").join(ends[1], "v"), "placed_edges")
    arc = ["weight", "cell", "u", "v", "value"]

    def crossing(level):
        """Edges between different cells of a level."""
        return placed.where(_cell(level, "uy", "ux") != _cell(level, "vy", "vx"))

    def borders(level):
        there = crossing(level)
        return there.select("weight", F.col("u").alias("node"), _cell(level, "uy", "ux").alias("cell")).unionByName(
            there.select("weight", F.col("v").alias("node"), _cell(level, "vy", "vx").alias("cell"))).distinct()

    def inside(rows, level):
        here = rows.withColumn("cell", _cell(level, "uy", "ux"))
        return here.where((F.col("cell") == _cell(level, "vy", "vx")) & F.col("value").isNotNull()).select(*arc)

    first = stage(borders(0), "border_nodes")
    graphs = [_packed(inside(placed, 0), first)]
    starts = first.select("weight", "cell", F.col("node").alias("src"), F.lit(False).alias("back"), "node", F.lit(0.0).alias("cost"),
                          F.lit(None).cast("array<long>").alias("goals"))
    costs = _search(starts, graphs[0], cellsearch.least_costs).where("src <> node").select("weight", "src", "node", "cost")
    below = costs.toDF("weight", "u", "v", "value")
    for level in range(1, top + 1):
        parts = below.join(ends[0], "u").select("weight", _cell(level, "uy", "ux").alias("cell"), "u", "v", "value")
        packed = _packed(parts.unionByName(inside(crossing(level - 1), level)), borders(level))
        spread = packed.repartition(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), "weight", "cell")
        matrix = stage(spread.groupBy("weight", "cell").applyInPandas(cellsearch.all_costs, MATRIX), "cell_matrix")
        graphs.append(matrix.select("weight", "cell", "nodes", "costs", "borders"))
        below = matrix.select("weight", F.explode(F.arrays_zip("u", "v", "value")).alias("pair")).select("weight", "pair.*")
    return Overlay(cells, graphs, costs)


def route_totals(overlay: Overlay, targets: DataFrame) -> DataFrame:
    """``(weight, src, dest, total)``: the least cost of every ``targets(weight, src, dest)`` that has a way."""
    def at(node, other, back):
        ends = targets.groupBy("weight", F.col(node).alias("src")).agg(F.collect_set(other).alias("goals"))
        return ends.select("weight", "src", F.lit(back).alias("back"), F.col("src").alias("node"), F.lit(0.0).alias("cost"), "goals")

    labels = stage(at("src", "dest", False).unionByName(at("dest", "src", True)), "ends")
    every = None
    for level, graph in enumerate(overlay.graphs):
        located = labels.join(overlay.cells, "node").select("weight", _cell(level).alias("cell"), *labels.columns[1:])
        found = _search(located, graph, cellsearch.cross_cell if level else cellsearch.least_costs)
        ahead = found.where("not back").select("weight", "src", "node", "cost")
        behind = labels.where("back").select("weight", F.col("src").alias("dest"), "node", F.col("cost").alias("rest"))
        met = targets.join(behind, ["weight", "dest"]).join(ahead, ["weight", "src", "node"]).groupBy(
            "weight", "src", "dest").agg(F.min(F.col("cost") + F.col("rest")).alias("total"))
        every = met if every is None else every.unionByName(met)
        labels = found.where("border").select("weight", "src", "back", "node", "cost")
    return every.groupBy("weight", "src", "dest").agg(F.min("total").alias("total"))
