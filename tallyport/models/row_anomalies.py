"""Score rows to detect multivariate outliers that per-column thresholds would miss."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_samp, expr, lit, when

from tallyport.functions.names import quoted_col
from tallyport.functions.numbers import is_finite
from tallyport.sinks.tables import replace_table
from tallyport.sources.tables import read_parquet

_MODEL_NAME = "covariance_model"
_SCHEMA = "measures array<string>, row_count bigint, mean array<double>, covariance array<array<double>>"

# Correlation matrix eigenvalues below this are treated as zero, allowing for floating-point error.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class CovarianceModel:
    """The mean and sample covariance of a set of measures, computed over rows where all of them are finite."""

    measures: list[str]
    row_count: int
    mean: list[float | None]
    covariance: list[list[float | None]]

    @classmethod
    def fit(cls, df: DataFrame, measures: Sequence[str]) -> CovarianceModel:
        cols = _measure_columns(measures)
        # Detect constant measures by min and max, since rounding error can give them a tiny nonzero variance.
        varies = [F.min(col) < F.max(col) for col in cols]

        def covariance_expr(i: int, j: int) -> Column:
            return when(
                varies[i] & varies[j], covar_samp(cols[min(i, j)], cols[max(i, j)])
            ).otherwise(0.0)

        indices = range(len(cols))
        stats = _filter_finite_rows(df, measures).agg(
            count("*"),
            array(*map(avg, cols)),
            array(*(array(*(covariance_expr(i, j) for j in indices)) for i in indices)),
        )
        return cls(list(measures), *stats.first())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CovarianceModel:
        return cls(**read_parquet(spark, f"{folder}/{_MODEL_NAME}").first().asDict())

    def save(self, spark: SparkSession, folder: str) -> None:
        replace_table(
            spark.createDataFrame(pa.Table.from_pylist([asdict(self)]), _SCHEMA),
            folder,
            _MODEL_NAME,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Return the rows whose measures are all finite, with their squared Mahalanobis distance as ``score``.

        Scores are null if the model was fitted on too few rows, or if the measures are linearly dependent.
        """
        whitening = self._whitening()
        if whitening is None:
            return _filter_finite_rows(df, self.measures).withColumn(
                "score", lit(None).cast("double")
            )
        centered = {
            f"_offset{i}": col - self.mean[i]
            for i, col in enumerate(_measure_columns(self.measures))
        }
        whitened = {
            f"_axis{i}": expr(
                " + ".join(
                    f"{name} * {weight!r}D" for name, weight in zip(centered, weights)
                )
            )
            for i, weights in enumerate(whitening.tolist())
        }
        squared_distance = expr(" + ".join(f"{name} * {name}" for name in whitened))
        scored = (
            _filter_finite_rows(df, self.measures)
            .withColumns(centered)
            .withColumns(whitened)
            .withColumn("score", squared_distance)
        )
        return scored.drop(*centered, *whitened)

    def _whitening(self) -> np.ndarray | None:
        """Return the whitening matrix, which maps centered values to uncorrelated values with unit variance.

        Returns None if there is no such matrix. The correlation matrix is used to keep that check scale-invariant.
        """
        if self.row_count <= len(self.measures):
            return None
        covariance = np.array(self.covariance)
        stddevs = np.sqrt(np.diag(covariance))
        if not (np.isfinite(covariance).all() and stddevs.all()):
            return None
        correlation = covariance / np.outer(stddevs, stddevs)
        if np.linalg.eigvalsh(correlation).min() < _SINGULARITY_TOLERANCE:
            return None
        return np.linalg.inv(np.linalg.cholesky(correlation)) / stddevs


def _measure_columns(measures: Sequence[str]) -> list[Column]:
    return [quoted_col(name).cast("double") for name in measures]


def _filter_finite_rows(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    for col in _measure_columns(measures):
        df = df.filter(is_finite(col))
    return df
