"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit import session

#: Edges that one task takes in to reduce them to a spanning forest.
TASK_EDGES = 2_000_000


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One edge from every vertex to the smallest one it is connected with; those have none."""
    ids, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    left, right, root = at[: len(a)], at[len(a) :], np.arange(len(ids))
    while True:
        one, other = root[left], root[right]
        if (one == other).all():
            break
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while (root[root] != root).any():
            root = root[root]
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return ids[linked], ids[root[linked]]


def _reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept, waiting, size = (np.zeros(0, np.int64),) * 2, [], 0
    for batch in batches:
        waiting.append(tuple(c.to_numpy() for c in batch.columns))
        size += len(batch)
        if size >= TASK_EDGES:
            kept, waiting, size = spanning_forest(*map(np.concatenate, zip(kept, *waiting))), [], 0
    a, b = spanning_forest(*map(np.concatenate, zip(kept, *waiting)))
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _to_smallest_neighbours(edges: DataFrame) -> DataFrame:
    """Link every vertex's larger neighbours, then its smaller ones, to its smallest neighbour."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
             .where("a <> b").distinct())
    down = large.groupBy("a").agg(F.min("b").alias("m"))
    return (large.join(down, "a").select(F.explode(F.array(
                F.struct(F.col("a"), F.col("m").alias("b")),
                F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id for every id named in an edge.

    ``edges`` has two long columns ``a`` and ``b``. Returns ``id`` and
    ``component_id``; ids without edges are absent. In each round, tasks of up
    to ``TASK_EDGES`` edges reduce them to spanning forests, which connect the
    same vertices with fewer edges. As long as there are several forests, they
    are then drawn towards the smallest neighbours, until each component is one
    star. Each step is written to the shared checkpoint folder, so a lost
    executor costs one step at most.
    """
    session.checkpoint_dir(edges.sparkSession)
    now, seen = edges.where("a <> b").select("a", "b").checkpoint(), None
    while True:
        tasks = math.ceil(now.count() / TASK_EDGES)
        now = now.coalesce(max(tasks, 1)).mapInArrow(_reduce, "a long, b long").checkpoint()
        if tasks <= 1:
            break
        now = _to_smallest_neighbours(now).checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    members = now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return members.unionAll(members.select(F.col("component_id").alias("id"), "component_id").distinct())
