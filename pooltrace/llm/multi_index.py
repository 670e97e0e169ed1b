"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length 1 and cut in half, and each half is assigned to
the nearest of its own centroids.  A pair of centroids is a cell of the index.
A query walks through the cells in the order of the summed distances of their
two centroids, taking the next cell from a heap, until the cells passed hold
enough vectors.  All of these are then ranked by their exact cosine.

Of equal vectors, only as many as a query can return are indexed, so copies
neither fill a cell nor crowd out other candidates.  Cells that hold, or are
visited by, more than `BLOCK` vectors are split into several groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pooltrace.llm.common import stored

CENTROIDS = 48
MIN_SHARE = 0.45
MAX_SAMPLE = 20_000
ROUNDS = 12
BLOCK = 2048


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite numbers throughout, not all of them zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, without the part that is the same for all centroids."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


class MultiIndex:
    """Centroids of the two halves of vectors."""

    def __init__(self, sample: np.ndarray, centroids: int, seed: int = 0):
        self.middle = sample.shape[1] // 2
        self.halves = [self._centroids(half, centroids, seed) for half in self._cut(sample)]

    def _cut(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, : self.middle], rows[:, self.middle :]

    @staticmethod
    def _centroids(points: np.ndarray, count: int, seed: int) -> np.ndarray:
        """Centroids by Lloyd's algorithm; those that lose all points stay where they are."""
        rng = np.random.default_rng(seed)
        centroids = points[rng.permutation(len(points))[:count]]
        for _ in range(ROUNDS):
            nearest = _distances(points, centroids).argmin(axis=1)
            sizes = np.bincount(nearest, minlength=len(centroids))
            sums = np.stack([np.bincount(nearest, column, len(centroids)) for column in points.T], axis=1)
            centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
        return centroids

    @property
    def width(self) -> int:
        return len(self.halves[1])

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """The cell of each vector: the pair of its nearest centroids as one number."""
        first, second = (
            _distances(half, centroids).argmin(axis=1) for half, centroids in zip(self._cut(rows), self.halves)
        )
        return first * self.width + second

    def walks(self, rows: np.ndarray, sizes: np.ndarray, enough: int) -> Iterator[list[int]]:
        """For each query, the filled cells nearest to it that hold ``enough`` vectors together."""
        apart = [_distances(half, centroids) for half, centroids in zip(self._cut(rows), self.halves)]
        for first, second in zip(*apart):
            rows_by, columns_by = first.argsort(), second.argsort()
            a, b = first[rows_by].tolist(), second[columns_by].tolist()
            heap, reached = [(a[0] + b[0], 0, 0)], 0
            cells = []
            while heap and reached < enough:
                _, i, j = heappop(heap)
                cell = int(rows_by[i]) * self.width + int(columns_by[j])
                if sizes[cell]:
                    reached += sizes[cell]
                    cells.append(cell)
                if j + 1 < len(b):
                    heappush(heap, (a[i] + b[j + 1], i, j + 1))
                if j == 0 and i + 1 < len(a):
                    heappush(heap, (a[i + 1] + b[0], i + 1, 0))
            yield cells


def _ranked(count: int):
    """Exact cosines of a block of queries with a block of vectors; each query's best."""

    def rank(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, asked = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        rows, wanted = (np.stack(t["vector"].to_list()).astype(np.float64) for t in (vectors, queries))
        lengths, sizes = (np.sqrt((x * x).sum(axis=1)) for x in (rows, wanted))
        rough = (wanted / sizes[:, None]) @ (rows / lengths[:, None]).T
        best = min(count + 1, len(ids))  # one more, as a query may find itself
        least = np.partition(rough, -best, axis=1)[:, -best]
        query, near = np.nonzero(rough >= least[:, None] - 1e-9)
        # Summed alike for each pair, so that equal vectors get equal scores.
        scores = (rows[near] * wanted[query]).sum(axis=1) / (lengths[near] * sizes[query])
        found = pd.DataFrame({"query_id": asked[query], "vec_id": ids[near], "score": scores})
        return found[found["query_id"] != found["vec_id"]]

    return rank


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    centroids: int = CENTROIDS,
    min_share: float = MIN_SHARE,
    max_sample: int = MAX_SAMPLE,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest found of every query.

    ``vectors`` holds ``vec_id, vector`` and ``queries`` holds ``query_id,
    vector``, all vectors being of one length; a query never finds the vector
    with its own id.  ``score`` is the cosine in double precision, and of
    equal scores the smaller ``vec_id`` comes first.  Vectors without a
    direction take no part and neither do rows without an id.  A query visits
    at least ``count`` others and the share ``min_share`` of all vectors.
    Vectors with little structure need a large share for a good recall, those
    in clear groups far less.  Centroids are
    fitted to at most ``max_sample`` vectors; every vector is indexed.
    """
    spark = vectors.sparkSession
    vectors = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    queries = queries.filter(F.col("query_id").isNotNull() & usable(F.col("vector")))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_sample).select("vector").toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = MultiIndex(_unit(sample["vector"]), centroids)

    @F.pandas_udf("int")
    def cell_of(rows: pd.Series) -> pd.Series:
        return pd.Series(index.cells(_unit(rows)))

    copies = Window.partitionBy("vector").orderBy("vec_id")
    entries = (
        vectors.select("vec_id", "vector")
        .withColumn("copy", F.row_number().over(copies))
        .filter(F.col("copy") <= count + 1)
        .select("vec_id", "vector", cell_of("vector").alias("cell"))
    )
    entries = stored(entries, "index-entries")
    # One row for each pair of centroids at most, whatever the number of vectors.
    sizes = np.zeros(len(index.halves[0]) * index.width, np.int64)
    for row in entries.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]

    enough = max(count + 1, int(np.ceil(min_share * sizes.sum())))

    @F.pandas_udf("array<int>")
    def walk(rows: pd.Series) -> pd.Series:
        return pd.Series(list(index.walks(_unit(rows), sizes, enough)))

    visits = stored(
        queries.select("query_id", "vector", F.explode(walk("vector")).alias("cell")), "index-visits"
    )
    blocks = F.broadcast(
        entries.groupBy("cell")
        .agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("entry_blocks"))
        .join(
            visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("query_blocks")),
            "cell",
        )
    )

    def block(key: str, count: str) -> Column:
        return F.pmod(F.xxhash64(key), F.col(count)).cast("int")

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    group = ["cell", "entry_block", "query_block"]
    left = entries.join(blocks, "cell").select(
        "vec_id", "vector", "cell", block("vec_id", "entry_blocks").alias("entry_block"), each("query_blocks").alias("query_block")
    )
    right = visits.join(blocks, "cell").select(
        "query_id", "vector", "cell", each("entry_blocks").alias("entry_block"), block("query_id", "query_blocks").alias("query_block")
    )
    found = (
        left.groupBy(group)
        .cogroup(right.groupBy(group))
        .applyInPandas(_ranked(count), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
