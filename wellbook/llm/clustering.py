"""Cluster embeddings with exact integer k-means, pruning distance computations with pivots.

Pruning uses LAESA (Micó, Oncina and Vidal, 1994). Each vector's distances to a few fixed pivots
are precomputed. By the triangle inequality, the distance between a vector and a centroid is at
least the difference between their distances to any pivot. This gives a lower bound for every
centroid in each iteration, and exact distances are computed only for centroids whose bound doesn't
exceed the best distance so far.

Iterations never shuffle vectors: each task emits one partial sum per cluster. Assignments and
centroids use integer arithmetic, so results are independent of pivots, partitioning and retries.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    col,
    concat,
    count,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    raise_error,
    sha2,
    size,
    transform,
    when,
)

from wellbook.llm.corpus import bounded_sample, checkpoint_to_storage
from wellbook.sources.tables import ensure_parallelism

# Limits how many lower bounds (one per vector-centroid pair) a task holds in memory at once.
_MAX_BOUNDS_PER_BATCH = 1 << 18
# Pivot distances are stored as float32. Their relative rounding error is far below this tolerance.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class KMeansConfig:
    """Parameters for k-means clustering.

    Attributes:
        clusters, rounds: The number of centroids and the maximum number of iterations.
        dimensions: The expected vector length. Vectors of any other length are dropped.
        scale: Each component x is quantized to the integer ``floor(scale * x)``.
        seed: The initial centroids are the vectors with the smallest SHA-256 of ``SEED:VEC_ID``.
        pivots, pivot_sample: The number of pivots and the size of the sample they are chosen from.
            These affect only how many distances are computed.
    """

    clusters: int = 8
    rounds: int = 10
    dimensions: int = 64
    scale: int = 1024
    seed: int = 3
    pivots: int = 16
    pivot_sample: int = 2048


@dataclass(frozen=True)
class ClusteringResult:
    """The output of k-means. Both DataFrames are checkpointed.

    Attributes:
        members: One row per vector, with its ``vec_id``, its ``cluster``, its squared ``distance``
            to that centroid, and the number of exact distances computed (``measured``).
        clusters: One row per ``cluster``, with its integer ``centroid``, its ``size`` and its
            ``inertia``, the sum of its members' squared distances.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_embeddings(
    embeddings_df: DataFrame, config: KMeansConfig = KMeansConfig()
) -> ClusteringResult:
    """Cluster the ``embedding`` of each ``vec_id``; other columns are ignored.

    Each iteration assigns every vector to its nearest centroid, then updates each centroid to the
    mean of its vectors, rounded down. A final assignment follows the last iteration.

    - Ties go to the lowest cluster ID, and an empty cluster keeps its previous centroid.
    - Vectors that are null, have the wrong length, or contain null or non-finite components are
      dropped.
    - Duplicate rows are counted and returned once per occurrence. Vectors with a null ID are
      clustered normally, but rank last when choosing initial centroids.
    - With fewer vectors than clusters there is one cluster per vector, so empty input produces
      empty results.
    - Components large enough to overflow a 64-bit distance raise an error; lower the scale.
    """
    vectors_df = quantize(embeddings_df, config)
    centroids = _init_centroids(vectors_df, config)
    sample_df = bounded_sample(
        vectors_df.select("vector"), "vector", config.pivot_sample
    )
    pivots = choose_pivots(
        np.vstack([centroids, _collect_vectors(sample_df, config)]), config.pivots
    )
    indexed_df = checkpoint_to_storage(
        _with_pivot_distances(ensure_parallelism(vectors_df), pivots)
    )
    for _ in range(config.rounds):
        centroids, previous_centroids = (
            _update_centroids(indexed_df, centroids, pivots),
            centroids,
        )
        if np.array_equal(centroids, previous_centroids):
            break
    members_df = checkpoint_to_storage(_assign_clusters(indexed_df, centroids, pivots))
    return ClusteringResult(
        members_df, checkpoint_to_storage(_summarize_clusters(members_df, centroids))
    )


def quantize(embeddings_df: DataFrame, config: KMeansConfig) -> DataFrame:
    """Drop incomplete or non-finite embeddings and return ``vec_id`` and an integer ``vector``."""
    values = col("embedding").cast("array<double>")
    is_finite = array_max(values) < np.inf
    is_finite &= array_min(values) > -np.inf
    is_complete = (size(values) == config.dimensions) & forall(values, isnotnull)
    # This limit caps the squared distance between two vectors at about 2^61.
    limit = 2**29.5 / config.dimensions**0.5 / config.scale
    is_in_range = greatest(array_max(values), -array_min(values)) <= limit
    quantized = transform(values, lambda value: floor(value * config.scale).cast("int"))
    vector = when(is_in_range, quantized).otherwise(
        raise_error(f"a component is beyond {limit:g}")
    )
    valid_df = embeddings_df.filter(is_complete & is_finite)
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def choose_pivots(candidates: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to ``num_pivots`` well-separated vectors by farthest-first traversal."""
    pivot_indices = []
    min_distances = np.full(len(candidates), np.iinfo(np.int64).max)
    while len(pivot_indices) < num_pivots and min_distances.any():
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _squared_norms(candidates - candidates[pivot_indices[-1]])
        )
    return candidates[pivot_indices]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    distances = np.empty((len(vectors), len(pivots)), np.float32)
    for column, pivot in enumerate(pivots):
        distances[:, column] = np.sqrt(_squared_norms(vectors - pivot))
    return distances


class PivotSearch:
    """Nearest-centroid search that prunes candidates using precomputed pivot distances."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray) -> None:
        self.centroids = centroids
        self._to_pivots = pivot_distances(centroids, pivots)

    def lower_bounds(self, to_pivots: np.ndarray) -> np.ndarray:
        """Return a lower bound on the squared distance for each vector-centroid pair."""
        bounds = np.zeros((len(to_pivots), len(self.centroids)), np.float32)
        for vector_distances, centroid_distances in zip(to_pivots.T, self._to_pivots.T):
            np.maximum(
                bounds,
                np.abs(vector_distances[:, None] - centroid_distances),
                out=bounds,
            )
        error_scale = to_pivots.max(axis=1, initial=0)[:, None] + self._to_pivots.max(
            axis=1, initial=0
        )
        return np.square(
            np.maximum(bounds - _ROUNDING_TOLERANCE * error_scale, 0), dtype=np.float64
        )

    def nearest(
        self, vectors: np.ndarray, to_pivots: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return each vector's ``cluster``, squared ``distance`` and ``measured`` centroid count.

        Centroids are evaluated in order of their lower bounds, so the search stops at the first
        pruned one. A centroid whose bound equals the best distance is still evaluated, because it
        may win the tie-break.
        """
        bounds = self.lower_bounds(to_pivots)
        best_distances = np.full(len(vectors), np.iinfo(np.int64).max)
        clusters, num_evaluated = np.zeros((2, len(vectors)), np.int32)
        active = np.arange(len(vectors))
        for next_centroids in np.argsort(bounds, axis=1).T:
            active = active[
                bounds[active, next_centroids[active]] <= best_distances[active]
            ]
            if not len(active):
                break
            candidates = next_centroids[active]
            distances = _squared_norms(vectors[active] - self.centroids[candidates])
            is_better = (distances < best_distances[active]) | (
                (distances == best_distances[active]) & (candidates < clusters[active])
            )
            best_distances[active[is_better]], clusters[active[is_better]] = (
                distances[is_better],
                candidates[is_better],
            )
            num_evaluated[active] += 1
        return {
            "cluster": clusters,
            "distance": best_distances,
            "measured": num_evaluated,
        }

    def scan(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, dict]]:
        """Split record batches into chunks and yield each chunk with its cluster assignments."""
        chunk_size = 1 + _MAX_BOUNDS_PER_BATCH // max(len(self.centroids), 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                yield chunk, self.nearest(
                    _lists_to_matrix(chunk["vector"]),
                    _lists_to_matrix(chunk["to_pivots"]),
                )


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences, dtype=np.int64)


def _lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), len(lists[0]))


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = matrix.shape[1] * np.arange(len(matrix) + 1, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _collect_vectors(sample_df: DataFrame, config: KMeansConfig) -> np.ndarray:
    vectors = [row.vector for row in sample_df.collect()]
    return np.array(vectors, np.int64).reshape(-1, config.dimensions)


def _init_centroids(vectors_df: DataFrame, config: KMeansConfig) -> np.ndarray:
    seeded_hash = sha2(
        concat(lit(f"{config.seed}:"), col("vec_id").cast("string")), 256
    )
    ordered_df = vectors_df.withColumn("draw", seeded_hash).orderBy(
        asc_nulls_last("draw"), "vector"
    )
    return _collect_vectors(ordered_df.limit(config.clusters), config)


def _with_pivot_distances(vectors_df: DataFrame, pivots: np.ndarray) -> DataFrame:
    def append_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            distances = pivot_distances(_lists_to_matrix(batch["vector"]), pivots)
            yield batch.append_column("to_pivots", _matrix_to_lists(distances))

    return vectors_df.mapInArrow(
        append_distances, "vec_id long, vector array<int>, to_pivots array<float>"
    )


def _update_centroids(
    indexed_df: DataFrame, centroids: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Run one k-means iteration. Only per-cluster data is broadcast and collected."""
    broadcast_search = indexed_df.sparkSession.sparkContext.broadcast(
        PivotSearch(centroids, pivots)
    )
    num_clusters, num_dims = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_clusters, num_dims + 1), np.int64)
        for chunk, assignments in broadcast_search.value.scan(batches):
            np.add.at(
                totals[:, :num_dims],
                assignments["cluster"],
                _lists_to_matrix(chunk["vector"]),
            )
            totals[:, num_dims] += np.bincount(
                assignments["cluster"], minlength=num_clusters
            )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "total": totals.flat[flat_indices]}
        )

    partial_sums_df = indexed_df.drop("vec_id").mapInArrow(
        compute_partial_sums, "cell long, total long"
    )
    flat_indices, sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("total")).toArrow().columns
    )
    broadcast_search.destroy()
    totals = np.zeros((num_clusters, num_dims + 1), np.int64)
    totals.flat[flat_indices.to_numpy()] = sums.to_numpy()
    sizes = totals[:, num_dims:]
    return np.where(sizes > 0, totals[:, :num_dims] // np.maximum(sizes, 1), centroids)


def _assign_clusters(
    indexed_df: DataFrame, centroids: np.ndarray, pivots: np.ndarray
) -> DataFrame:
    broadcast_search = indexed_df.sparkSession.sparkContext.broadcast(
        PivotSearch(centroids, pivots)
    )

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, assignments in broadcast_search.value.scan(batches):
            yield pa.record_batch({"vec_id": chunk["vec_id"], **assignments})

    return indexed_df.mapInArrow(
        assign, "vec_id long, cluster int, distance long, measured int"
    )


def _summarize_clusters(members_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    centroids_df = members_df.sparkSession.createDataFrame(
        pa.table({"cluster": cluster_ids, "centroid": _matrix_to_lists(centroids)})
    )
    stats_df = members_df.groupBy("cluster").agg(
        count("*").alias("size"),
        F.sum(col("distance").cast("decimal(28)")).alias("inertia"),
    )
    return centroids_df.join(stats_df, "cluster", "left").fillna(0, ["size", "inertia"])
