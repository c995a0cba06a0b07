"""Near-duplicates among embeddings: links by cosine similarity, and one vector kept of each linked group.

Spherical k-means, fitted on a bounded sample, divides the unit sphere into cells. Every vector lives in its nearest
cell and also visits those cells in which a linked vector may live: two linked vectors lie at most a known distance
apart, so a cell can be skipped when the boundary to it is farther away. ``reach`` scales that distance. At 1 no link can
be missed; the default of 0.5 is four standard deviations of a random displacement in 64 dimensions and saves most of
the work. Inside a cell, blocks of visitors are multiplied with blocks of residents. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.llm.components import components, spanning_links
from brisa.llm.storage import stored
from brisa.sources.tables import read_table

SAMPLE = 20_000  # vectors that the cells are fitted on
RESIDENTS, VISITORS = 1000, 4000  # rows of a block
ROUNDS = 10


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision; first by their largest component, so that squares stay finite."""
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, k: int) -> np.ndarray:
    """k unit centres. Starts from evenly spaced rows; a centre without vectors stays where it is."""
    centres = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)]
    parts = np.array_split(vectors, len(vectors) // 1000 + 1)
    for _ in range(ROUNDS):
        sums = np.zeros_like(centres)
        np.add.at(sums, np.concatenate([(part @ centres.T).argmax(axis=1) for part in parts]), vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


class Cells:
    """Only the centres are kept: distances between them are computed for the cells at hand, as a table of all pairs of
    cells would grow as fast as the vectors."""

    def __init__(self, centres: np.ndarray, threshold: float, reach: float):
        self.centres = centres
        self.distance = reach * np.sqrt(max(0.0, 2 - 2 * threshold))

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own cell, and which cells it visits (its own among them)."""
        near = vectors @ self.centres.T
        homes, which = np.unique(near.argmax(axis=1), return_inverse=True)
        margin = self.distance * np.sqrt(np.maximum(0, 2 - 2 * self.centres[homes] @ self.centres.T)) + 1e-9
        return homes[which], near.max(axis=1, keepdims=True) - near <= margin[which]


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def cells_of(broadcast):
    """For each vector its own cell and the cells it visits. Vectors of another length than the centres share a cell."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = broadcast.value
        for batch in batches:
            length = pa.compute.list_value_length(batch.column(2)).to_numpy()
            home, visits = -length.astype(np.int64), [[-int(n)] for n in length]
            usual = np.flatnonzero(length == cells.centres.shape[1])
            if len(usual):
                home[usual], marks = cells.visits(unit(matrix(batch.column(2).take(pa.array(usual)))))
                for k, row in zip(usual, marks):
                    visits[k] = np.flatnonzero(row).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(home), pa.array(visits, pa.list_(pa.int64()))], ["node", "copies", "vector", "home", "visits"])

    return run


def links_in_block(broadcast, threshold: float):
    """Links between the visitors and the residents of a block: how many each vector has, and some that connect them."""

    def run(block: pa.Table) -> pa.Table:
        cells, resident = broadcast.value, block.column("resident").to_numpy()
        vectors = unit(matrix(block.column("vector").combine_chunks()))
        node, copies, home = (block.column(c).to_numpy() for c in ("node", "copies", "home"))
        a, b = np.flatnonzero(~resident), np.flatnonzero(resident)
        i, j = np.nonzero(vectors[a] @ vectors[b].T >= threshold)
        i, j = a[i], b[j]
        i, j = i[node[i] != node[j]], j[node[i] != node[j]]
        links = np.bincount(i, copies[j], len(node))
        if len(j) and home[b[0]] >= 0:  # a resident that doesn't visit the visitor's own cell has no other chance to count
            rows, which = np.unique(j, return_inverse=True)
            once = ~cells.visits(vectors[rows])[1][which, home[i]]
            links += np.bincount(j[once], copies[i[once]], len(node))
        counted = np.flatnonzero(links)
        distinct, number = np.unique(node, return_inverse=True)
        x, y = spanning_links(len(distinct), number[i], number[j])
        return pa.table({
            "node": pa.array(np.append(node[counted], distinct[x]), pa.int64()),
            "links": pa.array(np.append(links[counted], np.zeros(len(x))).astype(np.int64)),
            "other": pa.array(np.append(np.zeros(len(counted), np.int64), distinct[y]), pa.int64(), mask=np.arange(len(counted) + len(x)) < len(counted)),
        })

    return run


def vector_groups(vectors: DataFrame, threshold: float = 0.95, reach: float = 0.5) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    Two rows link when the cosine of their embeddings is at least ``threshold``. ``component_id`` is the smallest vec_id
    reachable by links, and the row with that id is kept. Embeddings that are null, empty or all zero, or hold a null or
    a non-finite component, link with nothing and are kept. Embeddings of different lengths never link.
    """
    spark, vector = vectors.sparkSession, F.col("embedding").cast("array<double>")
    fine = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(vector, lambda x: x != 0)
    # Adding 0.0 turns -0.0 into 0.0, so that equal vectors hash alike.
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(fine, F.transform(vector, lambda x: x + F.lit(0.0))).alias("vector"))
    rows = rows.withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    distinct = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("vector").alias("vector"))
    distinct = stored(distinct, "distinct-vectors")
    sample = [r.vector for r in distinct.orderBy("node").select("vector").limit(SAMPLE).collect()]
    usual = max({len(v) for v in sample}, key=[len(v) for v in sample].count, default=1)
    sample = unit(np.array([v for v in sample if len(v) == usual] or [[1.0] * usual]))
    k = max(1, min(len(sample), int(np.sqrt(distinct.count()) / 2)))
    cells = spark.sparkContext.broadcast(Cells(spherical_kmeans(sample, k), threshold, reach))

    placed = distinct.mapInArrow(cells_of(cells), "node long, copies long, vector array<double>, home long, visits array<long>")
    placed = stored(placed, "vector-cells")
    visits = placed.select(F.explode("visits").alias("cell"))
    sizes = placed.groupBy(F.col("home").alias("cell")).agg(F.ceil(F.count("*") / RESIDENTS).alias("resident_blocks"))
    sizes = stored(sizes.join(visits.groupBy("cell").agg(F.ceil(F.count("*") / VISITORS).alias("visitor_blocks")), "cell"), "cell-sizes")
    draw, columns = F.xxhash64(F.col("node")), ["node", "copies", "vector", "home"]

    def dealt(cell, resident: bool) -> DataFrame:
        own, other = ("resident_blocks", "visitor_blocks") if resident else ("visitor_blocks", "resident_blocks")
        part = placed.select(*columns, cell.alias("cell")).join(sizes, "cell").select(
            "*", F.pmod(draw, F.col(own)).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias("other"))
        i, j = ("own", "other") if resident else ("other", "own")
        return part.select("cell", F.col(i).alias("i"), F.col(j).alias("j"), F.lit(resident).alias("resident"), *columns)

    blocks = dealt(F.col("home"), True).unionByName(dealt(F.explode("visits"), False))
    found = blocks.groupBy("cell", "i", "j").applyInArrow(links_in_block(cells, threshold), "node long, links long, other long")
    found = stored(found, "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    labels = components(found.where("other is not null").select("node", "other"))

    known = distinct.select("node", "copies").join(counts, "node", "left").join(labels, "node", "left")
    known = known.select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("root"))
    rooted = rows.select("vec_id", "node").join(known, "node", "left")
    least = rooted.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return rooted.join(least, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine similarity of 0.95 or more."""
    return vector_groups(read_table(spark, tables, "embeddings"))
