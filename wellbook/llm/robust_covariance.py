"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The estimate is the mean and covariance of the most concentrated fraction of a group, so it is
robust to arbitrary outliers in the remainder. It is computed with the concentration steps (C-steps)
of Rousseeuw and Van Driessen (1999), using robust initialization as in Hubert, Rousseeuw and
Verdonck (2012) and ridge regularization as in Boudt et al. (2020).

Each C-step needs the rows nearest to the current estimate. To avoid sorting a group, moments are
aggregated map-side into narrow distance buckets (*shells*), which are selected in order of
increasing distance. A task therefore receives at most ``2 * _MAX_SHELL + 1`` rows per group,
regardless of the group's size.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log,
    percentile,
    struct,
)

from wellbook.llm.corpus import checkpoint_to_storage
from wellbook.operators.joins import lookup, union_by_name

_MODEL_SCHEMA = """
    group string, size long, center array<double>, whitening array<double>, log_det double,
    gain double
"""
# Each shell spans about 3% in squared distance. The first and last shells are open-ended.
_SHELLS_PER_LOG = 32
_MAX_SHELL = 8 * _SHELLS_PER_LOG
_NORMAL_IQR = 1.349
_REWEIGHTING_QUANTILE = 0.975


def fit_robust_covariance(
    points: DataFrame,
    columns: Sequence[str],
    support_fraction: float = 0.7,
    min_std: float = 0.05,
) -> DataFrame:
    """Fit a model per ``group`` of materialized ``points``, for :func:`squared_mahalanobis_distance`.

    After :func:`fit_raw_mcd`, a final reweighting step refits on all inliers, which makes the
    estimate more precise.
    """
    models = fit_raw_mcd(points, columns, support_fraction, min_std)
    inlier_weight_fn = partial(
        _shell_weights_within, chi_square_quantile(_REWEIGHTING_QUANTILE, len(columns))
    )
    return _refit_groups(
        points, models, columns, inlier_weight_fn, _REWEIGHTING_QUANTILE, min_std
    )


def fit_raw_mcd(
    points: DataFrame, columns: Sequence[str], support_fraction: float, min_std: float
) -> DataFrame:
    """Fit each group's raw MCD estimate on the most concentrated ``support_fraction`` of its rows.

    ``min_std ** 2`` is added to the covariance diagonal, so constant columns and tiny groups also
    get an estimate. A group converges when a C-step reduces its determinant by less than 1%. This
    is guaranteed to happen, because the regularization bounds the determinant from below.
    """
    active = _start(points, columns, min_std)
    converged = []
    while not (converged and active.isEmpty()):
        models = _refit_groups(
            points,
            active,
            columns,
            partial(_nearest_shell_weights, support_fraction),
            support_fraction,
            min_std,
        )
        active = models.filter("gain > 0.01")
        converged.append(models.filter("gain <= 0.01"))
    return union_by_name(converged)


def shrink_to_parents(
    models: DataFrame, parents: DataFrame, prior_rows: float
) -> DataFrame:
    """Shrink each estimate towards its ``parent``, which has a prior weight of ``prior_rows`` rows.

    The two normal densities are combined by a weighted geometric mean, so in each direction the one
    with higher precision has more influence. This prevents a few outliers from masking themselves
    by inflating the covariance of a tiny group.
    """

    def pool_estimates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sizes, precision, information = (
                batch["size"].to_numpy()[:, None, None],
                0,
                0,
            )
            for column, weight in (("own", sizes), ("prior", prior_rows)):
                center = np.array(batch[column].field("center").to_pylist())[:, :, None]
                factor = batch[column].field("whitening").flatten().to_numpy()
                factor = factor.reshape(*center.shape[:2], -1)
                weighted_precision = (
                    weight / (sizes + prior_rows) * (factor.mT @ factor)
                )
                precision, information = (
                    precision + weighted_precision,
                    information + weighted_precision @ center,
                )
            covariance = np.linalg.inv(precision)
            whitening = np.linalg.inv(np.linalg.cholesky(covariance))
            pooled = [
                list(array.reshape(len(batch), -1))
                for array in (covariance @ information, whitening)
            ]
            yield pa.record_batch(
                [batch["group"], *pooled], ["group", "center", "whitening"]
            )

    estimate = struct("center", "whitening")
    priors = parents.select(col("group").alias("parent"), estimate.alias("prior"))
    joined = lookup(models.withColumn("own", estimate), priors, ["parent"])
    schema = "group string, center array<double>, whitening array<double>"
    return checkpoint_to_storage(
        joined.select("group", "size", "own", "prior").mapInArrow(
            pool_estimates, schema
        )
    )


def squared_mahalanobis_distance(columns: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance of each point, once joined to its group's model."""
    centered = [col(name) - col("center")[i] for i, name in enumerate(columns)]
    whitened = [
        sum(col("whitening")[i * len(columns) + j] * centered[j] for j in range(i + 1))
        for i in range(len(columns))
    ]
    return sum(F.pow(value, 2) for value in whitened)


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom, using its power series."""
    x, a = value / 2, dof / 2
    return sum(
        math.exp((a + k) * math.log(x) - x - math.lgamma(a + k + 1)) for k in range(400)
    )


def chi_square_quantile(share: float, dof: int) -> float:
    """Invert :func:`chi_square_cdf` by bisection, for values up to 400."""
    low, high = 0.0, 400.0
    while high - low > 1e-6:
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, dof) < share else (low, mid)
    return high


def _start(points: DataFrame, columns: Sequence[str], min_std: float) -> DataFrame:
    """Initialize models from medians and IQRs. Rounding limits the distinct values per task."""
    quartiles = [percentile(F.round(name, 2), [0.25, 0.5, 0.75]) for name in columns]
    scales = [hypot((q[2] - q[0]) / _NORMAL_IQR, min_std) for q in quartiles]
    diagonal = [
        lit(int(i == j)) / s for i, s in enumerate(scales) for j in range(len(columns))
    ]
    models = points.groupBy("group").agg(
        F.array([q[1] for q in quartiles]).alias("center"),
        F.array(diagonal).alias("whitening"),
        lit(math.inf).alias("log_det"),
    )
    return checkpoint_to_storage(models)


def _nearest_shell_weights(
    share: float, shells: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Weight shells to cover the nearest ``share`` of rows; the last may get a partial weight."""
    return np.clip(
        (math.ceil(share * counts.sum()) - (counts.cumsum() - counts)) / counts, 0, 1
    )


def _shell_weights_within(
    distance: float, shells: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return (shells <= max(math.log(distance) * _SHELLS_PER_LOG, shells[0])).astype(
        float
    )


def _refit_groups(
    points: DataFrame,
    models: DataFrame,
    columns: Sequence[str],
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    share: float,
    min_std: float,
) -> DataFrame:
    """Refit each group's model from its shells, weighted by ``weight_fn``."""
    n_features = len(columns)
    # Consistency correction: truncating a normal distribution to ``share`` shrinks its covariance.
    consistency_factor = share / chi_square_cdf(
        chi_square_quantile(share, n_features), n_features + 2
    )
    tril_indices = np.tril_indices(n_features)

    def fit_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("shell")
        counts = table["rows"].to_numpy()
        weights = weight_fn(table["shell"].to_numpy(), counts)
        moments = weights @ np.array(table["sums"].to_pylist()) / (weights @ counts)
        center = moments[:n_features]
        second_moments = np.zeros((n_features, n_features))
        second_moments[tril_indices] = second_moments[tril_indices[::-1]] = moments[
            n_features:
        ]
        covariance = consistency_factor * (second_moments - np.outer(center, center))
        cholesky_factor = np.linalg.cholesky(
            covariance + min_std**2 * np.eye(n_features)
        )
        log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
        return pa.table(
            {
                "group": table["group"][:1],
                "size": [counts.sum()],
                "center": [center],
                "whitening": [np.linalg.inv(cholesky_factor).ravel()],
                "log_det": [log_det],
                "gain": [table["log_det"][0].as_py() - log_det],
            }
        )

    shell = floor(log(squared_mahalanobis_distance(columns) + 1e-12) * _SHELLS_PER_LOG)
    shell = least(greatest(shell, lit(-_MAX_SHELL)), lit(_MAX_SHELL))
    terms = [
        *columns,
        *(col(columns[i]) * col(columns[j]) for i, j in zip(*tril_indices)),
    ]
    shells = (
        lookup(points, models, ["group"])
        .groupBy("group", "log_det", shell.alias("shell"))
        .agg(
            count("*").alias("rows"),
            F.array([F.sum(term) for term in terms]).alias("sums"),
        )
    )
    return checkpoint_to_storage(
        shells.groupBy("group").applyInArrow(fit_group, _MODEL_SCHEMA)
    )
