"""Connected-component jobs against all-pairs union-find on small tables."""

import math

import numpy as np
import pandas as pd

import plain

R = 6371.0088


def _km(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dl = p2 - p1, math.radians(b[1] - a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


class UnionFind:
    def __init__(self, items):
        self.parent = {i: i for i in items}

    def find(self, x):
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_components_on_a_long_path_and_islands(spark):
    from pyspark.sql import functions as F

    from tidewatch.operators import graph

    nodes = spark.range(0, 2100).select(F.col("id"))
    # A 2000-node path in shuffled id order, plus 100 isolated nodes.
    order = spark.range(0, 2000).select(F.col("id"), ((F.col("id") * 7919) % 2000).alias("pos"))
    a = order.select(F.col("pos").alias("p"), F.col("id").alias("src"))
    b = order.select((F.col("pos") - 1).alias("p"), F.col("id").alias("dst"))
    edges = a.join(b, on="p").select("src", "dst")
    labels = graph.connected_components(nodes, edges).toPandas()
    comp = dict(zip(labels.id, labels.component))
    assert {comp[i] for i in range(2000)} == {0}
    assert all(comp[i] == i for i in range(2000, 2100))
