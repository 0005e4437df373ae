"""Nearest neighbours by largest inner product, through a permutation index.

A vector is represented by its nearest pivots in order of distance. For each pivot an inverted file
lists the vectors that have it among them, and where. A query adds up, over its own pivots' files, how
well the places agree, which ranks the vectors by the footrule distance of the two orders; the best
are then compared with the query itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.sources.tables import table_path

NEIGHBOURS = 20
PIVOTS = 512
#: Pivots that represent a vector.
PLACES = 64
#: Share of a tile's distinct vectors that are compared with the query itself.
COMPARED = 0.1
LEAST_COMPARED = 800
#: Vectors and queries that meet in one task.
TILE_VECTORS, TILE_QUERIES = 16_000, 2_000

_FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` without vectors that are null, zero, or hold null or non-finite components.

    Vectors of another length than most take no part either.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    size = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return sound.where(F.size("embedding") == (size["size"] if size else 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors with one more component that gives all the same norm: near ones then have large inner products."""
    rest = np.maximum(norm**2 - (vectors**2).sum(axis=1), 0)
    return np.column_stack((vectors, np.sqrt(rest)))


def _spread(sample: np.ndarray, n: int) -> np.ndarray:
    """``n`` vectors of the sample, each the farthest from those before it: pivots that are alike tell nothing apart."""
    chosen, distance = [0], ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(n, len(sample)) and distance.max() > 0:
        chosen.append(int(np.argmax(distance)))
        distance = np.minimum(distance, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def _orders(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :places]


class PermutationIndex:
    """The inverted files of some distinct vectors."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, norm: float, places: int):
        self.vectors, self.pivots, self.places = vectors, pivots, min(places, len(pivots))
        orders = _orders(_lifted(vectors, norm), pivots, self.places)
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))
        self.files = [(by_pivot[a:b] // self.places, by_pivot[a:b] % self.places) for a, b in zip(starts, starts[1:])]

    def search(self, queries: np.ndarray, compared: int):
        """For each query the numbers of its ``compared`` closest vectors by footrule distance, and their inner products."""
        plain = np.column_stack((queries, np.zeros(len(queries))))
        for query, order in zip(queries, _orders(plain, self.pivots, self.places)):
            # Two places i and j of a shared pivot bring the footrule distance down by twice this.
            agreement = np.zeros(len(self.vectors), np.int32)
            for place, pivot in enumerate(order):
                members, places = self.files[pivot]
                agreement[members] += self.places - np.maximum(places, place)
            near = np.argpartition(-agreement, compared - 1)[:compared] if compared < len(agreement) else np.arange(len(agreement))
            yield near, np.einsum("ij,j->i", self.vectors[near], query)


def _search_tile(pivots: np.ndarray, norm: float, k: int, places: int, share: float, least: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(vectors) and len(queries):
            ids = vectors.column("vec_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            # Equal vectors are one entry of the index with all their ids, smallest first.
            distinct, group = np.unique(_matrix(vectors.column("embedding"))[order], axis=0, return_inverse=True)
            members = np.argsort(group.ravel(), kind="stable")
            starts = np.searchsorted(group.ravel()[members], np.arange(len(distinct) + 1))
            index = PermutationIndex(distinct, pivots, norm, places)
            compared = max(least, round(share * len(distinct)))
            for own, (near, scores) in zip(queries.column("vec_id").to_numpy(), index.search(_matrix(queries.column("embedding")), compared)):
                # k + 1 distinct vectors hold the k best ids, even if one of them is the query; ties come along.
                enough = near[scores >= np.partition(scores, -k - 1)[-k - 1]] if len(scores) > k + 1 else near
                score = dict(zip(near.tolist(), scores.tolist()))
                best = [(ids[members[starts[g]: min(starts[g + 1], starts[g] + k + 1)]], score[g]) for g in enough.tolist()]
                candidates = np.concatenate([x for x, _ in best])
                values = np.repeat([s for _, s in best], [len(x) for x, _ in best])
                values, candidates = values[candidates != own], candidates[candidates != own]
                first = np.lexsort((candidates, -values))[:k]
                found.append((np.full(len(first), own), candidates[first], values[first]))
        columns = [np.concatenate([f[i] for f in found]) if found else np.empty(0) for i in range(3)]
        return pa.table([pa.array(columns[0].astype(np.int64)), pa.array(columns[1].astype(np.int64)), pa.array(columns[2].astype(np.float64))],
                        names=["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, pivots: int = PIVOTS, places: int = PLACES,
                       compared: float = COMPARED, least_compared: int = LEAST_COMPARED) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` vectors with the largest inner products.

    Both inputs have ``vec_id`` and ``embedding``, and are used as ``usable`` leaves them. A query's own id is no
    candidate; ties go to the smaller id; with fewer than ``k`` candidates all are returned. The pivots are a sample of
    bounded size; every vector is indexed. Vectors and queries meet in tiles of bounded size, whatever the size of either.
    """
    vectors, queries = usable(vectors), usable(queries)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * pivots).toArrow()
    size = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    n, norm = vectors.agg(F.count("*"), F.max(size)).first()
    columns, rows = -(-n // TILE_VECTORS) or 1, -(-queries.count() // TILE_QUERIES) or 1
    points = _spread(_matrix(sample["embedding"]), pivots) if n else np.empty((0, 1))
    search = _search_tile(_lifted(points, norm or 0.0), norm or 0.0, k, places, compared, least_compared)

    def every(n: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    row_number = F.monotonically_increasing_id()  # deals rows out evenly even if ids repeat
    left = vectors.withColumn("column", row_number % columns).withColumn("row", every(rows))
    right = queries.withColumn("row", row_number % rows).withColumn("column", every(columns))
    found = left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others."""
    embeddings = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"))
