"""Link near-equal embeddings with an inverted multi-index.

Vectors are cut in two halves, each with a codebook of its own; the pair of
nearest codes is a vector's cell. A query visits every cell whose border is
near enough for the cell to hold a partner, so no link is lost. Small cells of
a label are kept together, and a query goes there once for all of them. What
the visited cells hold is verified by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gambit import session
from gambit.llm.components import connected_components
from gambit.sources.tables import read_table

CODES = 16
#: Vectors the codebooks are fitted on.
FIT_ROWS = 8192
#: Vectors of one side compared in one go.
BLOCK_ROWS = 2048


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), dtype=np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _codebook(x: np.ndarray, codes: int, seed: int = 1) -> np.ndarray:
    """Lloyd's k-means from a seeded choice of rows."""
    centers = x[np.random.default_rng(seed).permutation(len(x))[:codes]].copy()
    for _ in range(12):
        near = (x @ centers.T - (centers**2).sum(1) / 2).argmax(1)
        for i in range(len(centers)):
            if (near == i).any():
                centers[i] = x[near == i].mean(0)
    return centers


def _border(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest code of each row, and its distance to the region of every code."""
    d = ((x[:, None, :] - centers) ** 2).sum(2)
    near = d.argmin(1)
    apart = np.sqrt(((centers[near][:, None, :] - centers) ** 2).sum(2))
    return near, (d - d[np.arange(len(x)), near][:, None]) / (2 * np.maximum(apart, 1e-12))


def _cells(x: np.ndarray, books: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each row, and a lower bound of its distance to anything in each cell."""
    half = books[0].shape[1]
    (a, da), (b, db) = _border(x[:, :half], books[0]), _border(x[:, half:], books[1])
    bound = np.sqrt(da[:, :, None] ** 2 + db[:, None, :] ** 2).reshape(len(x), -1)
    return a * len(books[1]) + b, bound


def _together(placed: DataFrame) -> DataFrame:
    """Number the cells of each label anew, so that small neighbours share a number; ``home`` and ``visits`` follow."""
    before = F.sum("n").over(Window.partitionBy("label").orderBy("home")) - F.col("n")
    numbers = (placed.groupBy("label", "home").agg(F.count("*").alias("n"))
               .withColumn("number", F.floor(before / BLOCK_ROWS).cast("int"))
               .groupBy("label").agg(F.map_from_entries(F.collect_list(F.struct("home", "number"))).alias("known"))
               .select("label", F.transform(F.sequence(F.lit(0), F.lit(CODES**2 - 1)), lambda c: F.try_element_at("known", c)).alias("numbers")))
    number = lambda cell: F.get("numbers", cell)
    visits = F.array_distinct(F.filter(F.transform("visits", number), lambda v: v.isNotNull()))
    return placed.join(numbers, "label").withColumn("visits", visits).withColumn("home", number(F.col("home"))).drop("numbers")


def _visits(books: list[np.ndarray], reach: float):
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for at in range(0, len(f), 4096):
                part = f.iloc[at : at + 4096].copy()
                home, bound = _cells(_unit(part["embedding"]), books)
                bound[np.arange(len(part)), home] = -1
                part["home"] = home
                part["visits"] = [np.argsort(b)[: (b <= reach).sum()] for b in bound]
                yield part[["vec_id", "label", "copies", "embedding", "home", "visits"]]
    return run


def _compare(cosine: float):
    """Links between the queries and the vectors at home in one cell block."""
    def run(f: pd.DataFrame) -> pd.DataFrame:
        x, ids = _unit(f["embedding"]), f["vec_id"].to_numpy()
        own = f["at_home"].to_numpy()
        q, h = np.flatnonzero(~own), np.flatnonzero(own)
        if not len(q) or not len(h):
            return pd.DataFrame({"vec_id": [], "n": [], "lead": []})
        hit = (x[q] @ x[h].T >= cosine) & (ids[q][:, None] != ids[h])
        lead_q, lead_h, none = ids[q].copy(), ids[h].copy(), np.iinfo(np.int64).max
        while True:
            new_q = np.minimum(lead_q, np.where(hit, lead_h, none).min(1))
            new_h = np.minimum(lead_h, np.where(hit, new_q[:, None], none).min(0))
            if (new_q == lead_q).all() and (new_h == lead_h).all():
                break
            lead_q, lead_h = new_q, new_h
        some_q, some_h = hit.any(1), hit.any(0)
        n = hit @ f["copies"].to_numpy()[h]
        return pd.DataFrame({"vec_id": np.concatenate((ids[q][some_q], ids[h][some_h])),
                             "n": np.concatenate((n[some_q], np.zeros(some_h.sum(), np.int64))),
                             "lead": np.concatenate((lead_q[some_q], lead_h[some_h]))})
    return run


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links between embeddings of one label whose cosine is at least ``cosine``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``. Returns per row
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest vec_id reachable by links) and ``kept`` (it is that smallest).
    Vectors without label, of zero length, or with a null or non-finite
    component link with nothing; so do vectors of fewer than two components.
    Vectors of other lengths than the most common one are an error in the
    data and link only with equal vectors.
    """
    session.checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("embedding"))
    big = F.lit(float("inf"))
    sound = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 1)
                       & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < big))
                       & F.exists("embedding", lambda v: v != 0), F.lit(False))
    keyed = rows.withColumn("a", F.when(sound, F.xxhash64("label", "embedding"))).withColumn(
        "b", F.when(sound, F.xxhash64(F.lit(1), "embedding", "label")))
    first = keyed.where("a is not null").groupBy("a", "b").agg(
        F.min(F.struct("vec_id", "label", "embedding")).alias("f"), F.count("*").alias("copies")).select(
        "a", "b", "copies", "f.*").checkpoint()
    common = first.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    found = None
    if common:
        alike = first.where(F.size("embedding") == common["d"])
        sample = alike.select("vec_id", "label", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(
            FIT_ROWS).toPandas()
        x, half = _unit(sample["embedding"]), common["d"] // 2
        books = [_codebook(x[:, :half], CODES), _codebook(x[:, half:], CODES)]
        reach = float(np.sqrt(2 - 2 * cosine)) + 1e-9  # distance of two unit vectors with this cosine
        placed = alike.mapInPandas(_visits(books, reach), "vec_id long, label " + dict(first.dtypes)["label"]
                                   + ", copies long, embedding array<double>, home int, visits array<int>").checkpoint()
        placed = _together(placed)
        visits = placed.withColumn("cell", F.explode("visits"))
        sizes = visits.groupBy("label", "cell").agg(
            F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("q_blocks"),
            F.ceil(F.sum((F.col("home") == F.col("cell")).cast("int")) / BLOCK_ROWS).cast("int").alias("h_blocks")
        ).where("h_blocks > 0")
        own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.col(blocks)).cast("int")
        every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
        columns = ["label", "cell", "q", "h", "vec_id", "copies", "embedding"]
        asks = visits.join(sizes, ["label", "cell"]).withColumn("q", own("q_blocks")).withColumn(
            "h", every("h_blocks")).select(*columns, F.lit(False).alias("at_home"))
        homes = placed.withColumn("cell", F.col("home")).join(sizes, ["label", "cell"]).withColumn(
            "h", own("h_blocks")).withColumn("q", every("q_blocks")).select(*columns, F.lit(True).alias("at_home"))
        found = asks.unionByName(homes).groupBy("label", "cell", "q", "h").applyInPandas(
            _compare(cosine), "vec_id long, n long, lead long").checkpoint()
    else:
        found = vectors.sparkSession.createDataFrame([], "vec_id long, n long, lead long")
    classes = connected_components(found.select(F.col("vec_id").alias("a"), F.col("lead").alias("b")))
    whole = (first.select("a", "b", "copies", F.col("vec_id").alias("first_id"))
             .join(found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("n").alias("n")), "first_id", "left")
             .join(classes.withColumnRenamed("id", "first_id"), "first_id", "left")
             .select("a", "b", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "first_id").alias("component_id")))
    return keyed.select("vec_id", "a", "b").join(whole, ["a", "b"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def near_equal_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.93)
