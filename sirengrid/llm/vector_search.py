"""Exact search for the vectors with the highest inner products, in M-trees.

Vectors become whole numbers first, so that scores are exact and ties are real.
An M-tree needs a metric.  One more coordinate lifts all vectors of a tree to the
same length; then the inner product with a query falls as the distance grows.

The table is cut into blocks, each with a tree of its own: pages of vectors near a
pivot, and nodes of pages near a pivot.  Each keeps its covering radius and its
members' distances to the pivot.  A query visits nodes and pages from the nearest
on, and stops when the triangle inequality rules out the rest.  Within a page, the
stored distances rule out vectors before any product is computed.  Bounds that
equal the worst result so far are still visited, for ties go to the smaller id.

Equal vectors of a block are one entry with its smallest ids, as many as results
can name, so a large group of copies costs no more than one vector.  Queries come
in blocks of bounded size, each broadcast to all trees; results of a tree are few
per query and meet in a window.

Vectors that are null or hold null, infinite or NaN components take no part.
Missing components of shorter vectors count as 0.  Scores are exact up to 2**53.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sirengrid.llm.batches import read_table
from sirengrid.operators.joins import freeze

NEIGHBOURS = 10
SCALE = 1024
PAGE = 128
TREE_ROWS = 8_192
QUERY_BLOCK = 20_000
_SLACK = 1e-6  # relative, more than rounding can move a distance


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def _near_pivots(points: np.ndarray, size: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Groups of at most ``size`` points, each near a pivot drawn from them; a group's members come by distance."""
    count = -(-len(points) // max(1, size // 2))
    pivots = points[rng.choice(len(points), count, replace=False)]
    distance = _distances(points, pivots)
    nearest = distance.argmin(axis=1)
    order = np.lexsort((distance[np.arange(len(points)), nearest], nearest))
    edges = np.flatnonzero(np.append(True, np.diff(nearest[order]) > 0))
    groups = np.split(order, edges[1:])
    return [part for group in groups for part in np.array_split(group, -(-len(group) // size))]


class MTree:
    """Two levels of routing above the pages of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, kept: int):
        order = np.lexsort((ids, *vectors.T[::-1])) if len(ids) else np.empty(0, int)
        ids, vectors = ids[order], vectors[order]
        first = np.flatnonzero(np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1)))
        ends = np.append(first[1:], len(ids))
        self.ids = [ids[a : min(b, a + kept)] for a, b in zip(first, ends)]
        self.vectors = vectors[first]
        norms = (self.vectors**2).sum(axis=1)
        self.length = norms.max()
        points = np.column_stack([self.vectors, np.sqrt(self.length - norms)])
        rng = np.random.default_rng(17)
        self.pages = []
        for members in _near_pivots(points, PAGE, rng):
            pivot = points[members].mean(axis=0)
            distance = _distances(points[members], pivot[None])[:, 0]
            near = np.argsort(distance)
            self.pages.append((members[near], distance[near]))
        pivots = self.pivots = np.array([points[m].mean(axis=0) for m, _ in self.pages])
        radii = self.radii = np.array([d[-1] for _, d in self.pages])
        self.nodes = []
        for members in _near_pivots(pivots, max(2, int(len(pivots) ** 0.5)), rng):
            centre = pivots[members].mean(axis=0)
            to_parent = _distances(pivots[members], centre[None])[:, 0]
            self.nodes.append((centre, (to_parent + radii[members]).max(), members, to_parent))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(query, id, score) of each query's ``k`` best entries, ``own`` ids left out."""
        points = np.column_stack([queries, np.zeros(len(queries))])
        square = (queries**2).sum(axis=1)
        centres = np.array([centre for centre, *_ in self.nodes])
        to_nodes = _distances(points, centres)
        slack = _SLACK * (np.sqrt(square) + np.sqrt(self.length) + 1)
        node_bounds = np.maximum(0, to_nodes - np.array([radius for _, radius, *_ in self.nodes]))
        for query in range(len(queries)):
            # (score, -id) of the best so far, the worst of them first; ``reach`` is the distance it allows.
            best: list[tuple[float, int]] = []
            reach = np.inf
            for node in np.argsort(node_bounds[query]):
                if node_bounds[query, node] > reach + slack[query]:
                    break
                _, _, pages, to_parent = self.nodes[node]
                # The parent's distance bounds those to pages before they are computed.
                pages = pages[np.abs(to_nodes[query, node] - to_parent) - self.radii[pages] <= reach + slack[query]]
                if not len(pages):
                    continue
                to_pages = _distances(points[query][None], self.pivots[pages])[0]
                bounds = to_pages - self.radii[pages]
                for place in np.argsort(bounds):
                    if bounds[place] > reach + slack[query]:
                        break
                    members, to_pivot = self.pages[pages[place]]
                    span = reach + slack[query]
                    low, high = np.searchsorted(to_pivot, [to_pages[place] - span, to_pages[place] + span])
                    members = members[low : high + 1]
                    scores = self.vectors[members] @ queries[query]
                    if len(best) == k:
                        may = scores >= best[0][0]
                        members, scores = members[may], scores[may]
                    if not len(members):
                        continue
                    found = [(s, -i) for m, s in zip(members, scores.tolist()) for i in self.ids[m].tolist() if i != own[query]]
                    best = sorted(best + found)[-k:]
                    if len(best) == k:
                        reach = np.sqrt(max(0.0, self.length + square[query] - 2 * best[0][0]))
            for score, minus in best:
                yield query, -minus, int(score)


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(``vec_id``, ``vector``): components times ``scale``, rounded down; unusable vectors are left out."""
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.col("embedding").isNotNull() & usable).select("vec_id", parts.alias("vector"))


def _matrix(vectors: Iterable[np.ndarray], width: int = 0) -> np.ndarray:
    vectors = list(vectors)
    width = max([width, *map(len, vectors)])
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Each query's ``k`` highest scores among all rows but its own; both tables have (``vec_id``, ``vector``)."""
    spark = vectors.sparkSession
    trees = 1 + vectors.count() // TREE_ROWS
    blocks = vectors.repartition(trees, F.xxhash64("vec_id"))
    queries = freeze(queries.withColumn("block", F.lit(0)))
    parts = 1 + queries.count() // QUERY_BLOCK
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(parts)))
    found = None
    for part in range(parts):
        rows = queries.where(F.col("block") == part).toPandas()
        sent = spark.sparkContext.broadcast((rows["vec_id"].to_numpy(), _matrix(rows["vector"])))

        def search(frames: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            own, wanted = sent.value
            frames = [frame for frame in frames if len(frame)]
            if not frames or not len(own):
                return
            ids = np.concatenate([frame["vec_id"].to_numpy() for frame in frames])
            matrix = _matrix((v for frame in frames for v in frame["vector"]), wanted.shape[1])
            wanted = np.pad(wanted, ((0, 0), (0, matrix.shape[1] - wanted.shape[1])))
            results = list(MTree(ids, matrix, k + 1).search(wanted, own, k))
            yield pd.DataFrame([(own[q], i, s) for q, i, s in results], columns=["query_id", "vec_id", "score"])

        own_part = blocks.mapInPandas(search, "query_id long, vec_id long, score long")
        found = own_part if found is None else found.union(own_part)
    by_score = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
