"""Connected components of a graph given as links, by alternating star steps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import Steps


def _nearest(links: DataFrame) -> DataFrame:
    """Smallest neighbour of every node, itself included; combined before the shuffle."""
    return links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every node of ``links(a, b)``; the component is its smallest id.

    A large-star step ties every larger neighbour of a node to the node's
    smallest neighbour, a small-star step does so with the smaller ones; both
    keep what is connected connected, and the loop ends when the links are
    stars around the smallest ids.  Links to oneself are ignored.
    """
    steps = Steps()
    links = steps.write(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = steps.write(large, "large_star")
        low = _nearest(large)
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        small = steps.write(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "small_star")
        settled = links.exceptAll(small).isEmpty() and small.exceptAll(links).isEmpty()
        steps.clear(large, links)
        links = small
        if settled:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect what the links ``a[i] - b[i]`` connect: each node with its smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    other = label != np.arange(len(nodes))
    return nodes[other], nodes[label[other]]
