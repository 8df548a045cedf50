"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from seqframe.llm.frames import SaveFn, salted_join

_BATCHES_PER_CONTRACTION = 100


def connected_components(
    pairs_df: DataFrame, save: SaveFn, edges_per_task: int = 250_000
) -> DataFrame:
    """Given edges (`a`, `b`), return each non-root `node` and its component's smallest node, `root`.

    No step collects a node's neighbours, so node degree is unrestricted. Before each round, every
    task contracts the components within its partition into stars, which eliminates most rounds.
    """
    edges_df = pairs_df.selectExpr("a AS high", "b AS low")
    while True:
        n_tasks = edges_df.count() // edges_per_task + 1
        edges_df = save(
            edges_df.repartition(n_tasks).mapInArrow(
                _contract_edges, "high long, low long"
            )
        )
        bidirectional_df = edges_df.selectExpr(
            "stack(2, high, low, low, high) AS (high, low)"
        )
        nodes_df = save(
            _find_min_neighbours(bidirectional_df).withColumnRenamed("high", "low")
        )
        leaves_df = nodes_df.filter("least < low")
        if leaves_df.filter("n_rows > 1").count() == 0:
            return leaves_df.selectExpr("low AS node", "least AS root")

        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        joined_df = salted_join(edges_df, nodes_df, ["low"], ["high"])
        edges_df = save(joined_df.selectExpr("high", "least(least, low) AS low"))

        # Small star: connect each node and its smaller neighbours to the minimum among them.
        edges_df = save(
            salted_join(edges_df, _find_min_neighbours(edges_df), ["high"], ["low"])
            .selectExpr("if(low = least, high, low) AS high", "least AS low")
            .distinct()
        )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(
        F.min("low").alias("least"), count("*").alias("n_rows")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union each root with its smallest adjacent root until no edge connects two distinct roots."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while endpoints.size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
            endpoints = roots[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        is_leaf = nodes[roots] < nodes
        yield pa.record_batch({"high": nodes[is_leaf], "low": nodes[roots][is_leaf]})
