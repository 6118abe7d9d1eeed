"""Market factors, estimated by principal component analysis of standardised returns.

The matrix X has a row per date and a column per symbol, and is never assembled. Its columns stay in a
DataFrame, and subspace iteration (Halko, Martinsson and Tropp, 2011) carries only a thin basis matrix
between iterations, whose size depends on the number of dates and not on the number of symbols.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, get, lit, posexplode, transform

from driftline.functions.draws import DEFAULT_SEED, keyed_uniform
from driftline.functions.ragged import list_values
from driftline.functions.rowwise import as_arrays, numpy_udf
from driftline.operators.calibration import NEGLIGIBLE_STDDEV
from driftline.operators.history import collect_return_series
from driftline.sources.workspace import materialize

OVERSAMPLING_DIMS = 21
CONVERGENCE_TOLERANCE = 1e-3

_FACTOR_SCHEMA = (
    "symbol string, factor_no int, n_returns bigint, loading double, explained double"
)


def principal_factors(
    returns: DataFrame,
    n_factors: int = 3,
    min_returns: int = 60,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the `loading` for each symbol and factor, with the factor's `explained` variance ratio."""
    series = materialize(_standardised_columns(returns, n_factors, min_returns, seed))
    n_symbols, total_sum_squares = series.selectExpr(
        "count(*)", "sum(n_returns - 1)"
    ).first()
    if n_symbols < n_factors:
        return returns.sparkSession.createDataFrame([], _FACTOR_SCHEMA)
    calendar = np.sort(
        series.select(explode("days")).distinct().toArrow().column(0).to_numpy()
    )

    basis = np.random.default_rng(seed % 2**64).standard_normal(
        (len(calendar), n_factors + OVERSAMPLING_DIMS)
    )
    eigenvalue_sum = 0.0
    while True:
        basis = np.linalg.qr(basis).Q
        image, gram = _compute_image_and_gram(series, calendar, basis)
        weights, eigenvalues = _solve_principal_directions(image, gram)
        previous_sum = eigenvalue_sum
        eigenvalue_sum = eigenvalues[:n_factors].sum()
        if eigenvalue_sum - previous_sum <= CONVERGENCE_TOLERANCE * eigenvalue_sum:
            break
        basis = image @ weights[:, : n_factors + OVERSAMPLING_DIMS]

    @numpy_udf("array<double>")
    def compute_loadings(
        days: np.ndarray, values: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        return (
            _project_onto_basis(np.searchsorted(calendar, days), values, noise, basis)
            @ weights[:, :n_factors]
        )

    explained_ratios = lit((eigenvalues[:n_factors] / total_sum_squares).tolist())
    loadings = series.select(
        "symbol", "n_returns", posexplode(compute_loadings("days", "values", "noise"))
    )
    return loadings.select(
        "symbol",
        expr("pos + 1 AS factor_no"),
        "n_returns",
        col("col").alias("loading"),
        get(explained_ratios, "pos").alias("explained"),
    )


def _standardised_columns(
    returns: DataFrame, n_factors: int, min_returns: int, seed: int
) -> DataFrame:
    """Standardise each symbol's returns. Random `noise` supplies orthogonal directions if X is rank-deficient."""
    series = collect_return_series(returns, min_returns).filter(
        f"sqrt(variance) > {NEGLIGIBLE_STDDEV}"
    )
    noise = transform(
        lit(list(range(n_factors))),
        lambda j: keyed_uniform(seed, "noise", "symbol", j) - 0.5,
    )
    return series.withColumn("noise", noise).selectExpr(
        "symbol",
        "n_returns",
        "transform(dates, d -> unix_date(d)) AS days",
        "transform(returns, r -> (r - mean) / sqrt(variance)) AS values",
        "noise",
    )


def _project_onto_basis(
    row_indices: np.ndarray, values: np.ndarray, noise: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Return a symbol's row of B = [X'basis, noise], whose columns span the search space for the loadings."""
    return np.concatenate((values @ basis[row_indices], noise))


def _compute_image_and_gram(
    series: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute XB and B'B by summing within each partition, then adding the partial sums element-wise."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            for days, values, noise in zip(*map(as_arrays, batch.columns)):
                row_indices = np.searchsorted(calendar, days)
                coordinates = _project_onto_basis(row_indices, values, noise, basis)
                if sums is None:
                    sums = np.zeros(
                        (len(calendar) + len(coordinates), len(coordinates))
                    )
                sums[row_indices] += np.outer(values, coordinates)
                sums[len(calendar) :] += np.outer(coordinates, coordinates)
        if sums is not None:
            yield pa.record_batch(
                {"direction": np.arange(sums.shape[1]), "sums": list(sums.T.copy())}
            )

    partial_sums = series.select("days", "values", "noise").mapInArrow(
        compute_partial_sums, "direction bigint, sums array<double>"
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(col("sums")))).alias(
        "sums"
    )
    totals = (
        partial_sums.groupBy("direction").agg(vector_sum).toArrow().sort_by("direction")
    )
    sums = list_values(totals["sums"].combine_chunks()).reshape(totals.num_rows, -1).T
    return sums[: len(calendar)], sums[len(calendar) :]


def _solve_principal_directions(
    image: np.ndarray, gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return weights W that make BW orthonormal, and X's sum of squares along each direction, largest first."""
    norms = np.sqrt(gram.diagonal())
    scales = np.divide(
        1, norms, out=np.zeros_like(norms), where=norms > 1e-6 * norms.max()
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(scales, scales))
    is_independent = eigenvalues > 1e-8 * eigenvalues.max()
    whitening = (
        scales[:, None]
        * eigenvectors[:, is_independent]
        / np.sqrt(eigenvalues[is_independent])
    )
    _, singular_values, rotation = np.linalg.svd(image @ whitening, full_matrices=False)
    return whitening @ rotation.T, singular_values**2
