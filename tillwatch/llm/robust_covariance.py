"""Minimum covariance determinant (MCD) estimates for any number of groups of any size.

A concentration step (Rousseeuw and Van Driessen, 1999) refits a group on the points closest to its
current estimate, which lowers the determinant. Here, each step is one aggregation that computes
moments by group and shell (a narrow distance bucket). Summing the innermost shells gives the next
estimate, so no task has to hold a group's points in memory. Estimates are joined to the points with
a broadcast join if their measured size is small; otherwise the large groups are salted.
"""

import math
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    inline,
    lit,
    log2,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from tillwatch.llm.arrays import (
    to_list_array,
    offsets_to_row_indices,
    to_ragged_values,
    to_struct_array,
)
from tillwatch.llm.frames import store
from tillwatch.operators.lookups import Lookup

_SHELLS_PER_DOUBLING = 24
_LOG_DETERMINANT_TOLERANCE = 0.002
_ESTIMATE_TYPE = "struct<points: long, center: array<double>, whitening: array<double>, log_determinant: double>"


def chi_square_quantile(probability: float, dof: int) -> float:
    """Approximate a chi-square quantile by treating the cube root as normal (Wilson-Hilferty)."""
    variance = 2 / (9 * dof)
    return dof * NormalDist(1 - variance, math.sqrt(variance)).inv_cdf(probability) ** 3


def _consistency_factor(support: float, dimensions: int) -> float:
    """Return the covariance correction for a Gaussian trimmed to its inner ``support`` fraction."""
    if support == 1:
        return 1.0
    cutoff = chi_square_quantile(support, dimensions)
    variance = 2 / (9 * (dimensions + 2))
    cube_root = (cutoff / (dimensions + 2)) ** (1 / 3)
    return support / NormalDist(1 - variance, math.sqrt(variance)).cdf(cube_root)


def squared_mahalanobis_distance(
    point_column: str, estimate_column: str, dimensions: int
) -> Column:
    """Return the squared Mahalanobis distance for the named point and estimate columns."""
    deltas = [
        f"({point_column}[{axis}] - {estimate_column}.center[{axis}])"
        for axis in range(dimensions)
    ]
    whitened = [
        " + ".join(
            f"{estimate_column}.whitening[{i * dimensions + j}] * {deltas[j]}"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    ]
    return expr(" + ".join(f"pow({value}, 2)" for value in whitened))


def _estimates(shells: pa.Array, dimensions: int, support: float) -> pa.Array:
    """Compute an estimate per list of shells from its innermost ``support`` fraction of points.

    Shells are ordered innermost first, and each holds its index, count, sums and sums of products.
    The shell at the cutoff gets a fractional weight.
    """
    upper = np.triu_indices(dimensions)
    width = 2 + dimensions + len(upper[0])
    values, offsets = to_ragged_values(shells)
    moments = values.reshape(-1, width)[:, 1:]
    offsets = offsets // width
    counts = moments[:, 0]
    row_indices = offsets_to_row_indices(offsets)
    group_sizes = np.add.reduceat(counts, offsets[:-1])
    preceding_counts = np.cumsum(counts) - counts
    cutoffs = np.ceil(support * group_sizes) + preceding_counts[offsets[:-1]]
    weights = np.clip((cutoffs[row_indices] - preceding_counts) / counts, 0, 1)
    sums = np.add.reduceat(moments * weights[:, None], offsets[:-1])
    center, second_moments = np.split(sums[:, 1:] / sums[:, :1], [dimensions], axis=1)

    covariance = np.zeros((len(group_sizes), dimensions, dimensions))
    covariance[:, *upper] = covariance[:, *upper[::-1]] = second_moments
    covariance -= center[:, :, None] * center[:, None, :]
    cholesky = np.linalg.cholesky(
        _consistency_factor(support, dimensions) * covariance + np.eye(dimensions)
    )
    row_offsets = np.arange(len(offsets))
    return to_struct_array(
        points=group_sizes.astype(np.int64),
        center=to_list_array(center.ravel(), dimensions * row_offsets),
        whitening=to_list_array(
            np.linalg.inv(cholesky).ravel(), dimensions**2 * row_offsets
        ),
        log_determinant=2 * np.log(np.linalg.diagonal(cholesky)).sum(axis=1),
    )


def _run_concentration_step(
    points_df: DataFrame, keys: list[str], dimensions: int, support: float
) -> DataFrame:
    """Compute one ``estimate`` per ``keys`` group from points with a ``shell`` column."""
    axes = [f"point[{axis}]" for axis in range(dimensions)]
    terms = ["1D", *axes, *map(" * ".join, combinations_with_replacement(axes, 2))]
    moments = expr(f"array(shell, {', '.join(f'sum({term})' for term in terms)})")
    moments_df = points_df.groupBy(*keys, "shell").agg(moments.alias("moments"))
    sorted_moments = flatten(sort_array(collect_list("moments")))

    def compute_estimates(shells: pa.Array) -> pa.Array:
        return _estimates(shells, dimensions, support)

    shells_df = moments_df.groupBy(*keys).agg(sorted_moments.alias("shells"))
    return shells_df.select(
        *keys, arrow_udf(compute_estimates, _ESTIMATE_TYPE)("shells").alias("estimate")
    )


def fit_robust_estimates(
    points_df: DataFrame, dimensions: int, *, support: float = 0.75, max_steps: int = 10
) -> DataFrame:
    """Fit one ``estimate`` per ``group`` on its finite ``point`` arrays. Groups must not be null.

    The estimate describes the most concentrated ``support`` fraction of the points, so the rest can
    be arbitrary outliers. Each covariance is regularized by adding the identity matrix, so even a
    group of identical points has an estimate. Scale the features so that a spread of 1 is within
    normal variation.

    Each group is initialized twice at its mean, once with its sample covariance and once with the
    identity, and the fit with the lower determinant is returned. Every step scans ``points_df``, so
    it should be materialized first.
    """
    initial_df = _run_concentration_step(
        points_df.withColumn("shell", lit(0)), ["group"], dimensions, 1
    )
    covariance_init = col("estimate").withField("log_determinant", lit(math.inf))
    identity_init = covariance_init.withField(
        "whitening", lit(np.eye(dimensions).ravel().tolist())
    )
    initializations = posexplode(array(covariance_init, identity_init)).alias(
        "start", "estimate"
    )
    fits_df = store(
        initial_df.select("group", initializations, lit(True).alias("moving"))
    )

    distance = squared_mahalanobis_distance("point", "estimate", dimensions)
    for _ in range(max_steps):
        unconverged_df = fits_df.filter("moving").groupBy("group")
        unconverged_df = unconverged_df.agg(
            collect_list(struct("start", "estimate")).alias("starts")
        )
        joined_df = Lookup(unconverged_df, "group").join(points_df, "inner")
        bucketed_df = joined_df.select("group", "point", inline("starts")).withColumns(
            {
                "shell": floor(_SHELLS_PER_DOUBLING * log2(distance + 0.01)),
                "previous": col("estimate.log_determinant"),
            }
        )
        updated_df = _run_concentration_step(
            bucketed_df, ["group", "start", "previous"], dimensions, support
        )
        improvement = col("previous") - col("estimate.log_determinant")
        updated_df = updated_df.withColumn(
            "moving", improvement > _LOG_DETERMINANT_TOLERANCE
        ).drop("previous")
        fits_df = store(updated_df.unionByName(fits_df.filter("not moving")))
        if not fits_df.filter("moving").count():
            break
    best_estimate = min_by("estimate", struct("estimate.log_determinant", "start"))
    return fits_df.groupBy("group").agg(best_estimate.alias("estimate"))
