"""Connected components of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.operators.graph import component_labels
from roadflow.session import stage


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size - 1`` the smallest node that the links ``a - b`` reach."""
    root = np.arange(size)
    while True:
        new = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = np.minimum(new[new], new[root])
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest node reachable over ``links(a, b)``, for nodes with a smaller one."""
    return component_labels(links.select(F.col("a").alias("u"), F.col("b").alias("v"))).where("label < node")


def smallest_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, label, component_id)``: for each of ``nodes(node, id)`` the smallest node and ``id`` that links reach."""
    labels = components(links).withColumnRenamed("node", "_node")
    named = stage(nodes.join(labels, F.col("node") == F.col("_node"), "left").select(
        "node", F.coalesce("label", "node").alias("label"), "id"), "labelled")
    least = stage(named.groupBy("label").agg(F.min("id").alias("component_id")), "least")
    return stage(named.join(least, "label").select("node", "label", "component_id"), "components")
