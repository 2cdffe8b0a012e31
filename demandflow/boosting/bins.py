"""Feature binning: the candidate split thresholds for each feature."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


class ValueCounts(NamedTuple):
    """A feature's distinct finite values in ascending order, with their row counts."""

    values: np.ndarray
    n_rows: np.ndarray

    def edges(self, n_bins: int) -> np.ndarray:
        """Return the upper edges of all but the last of at most ``n_bins`` bins. Bin 0 holds missing values."""
        edges = self.values[:-1] / 2 + self.values[1:] / 2
        if len(self.values) >= n_bins:
            # Units are mostly 0. Square-root weighting stops frequent values from leaving too few bins for rare ones.
            cum_weights = np.cumsum(np.sqrt(self.n_rows))
            bins = (cum_weights - cum_weights[0]) * (n_bins - 1) // cum_weights[-1]
            edges = edges[np.diff(bins) > 0]
        return np.concatenate([[-np.inf], edges])


def compute_value_counts(examples: DataFrame) -> dict[int, list[ValueCounts]]:
    """Return the value counts of each feature, keyed by ``dataset``.

    Every value is counted, rounded to four significant digits. This limits the collected result to 9,000
    distinct values per power of ten, regardless of the row count.
    """
    group_cols = ["dataset", "feature"]
    counts_df = (
        examples.selectExpr("dataset", "posexplode_outer(features) AS (feature, value)")
        .groupBy(*group_cols, "value")
        .count()
        .groupBy(
            *group_cols,
            expr("try_cast(format_string('%.3e', value) AS DOUBLE) AS value")
        )
        .agg(F.sum("count").alias("n_rows"))
    )
    value_counts: dict[int, list[ValueCounts]] = {}
    for (dataset, _), group in counts_df.toArrow().to_pandas().groupby(group_cols):
        group = group[np.isfinite(group["value"])].sort_values("value")
        value_counts.setdefault(dataset, []).append(
            ValueCounts(group["value"].to_numpy(), group["n_rows"].to_numpy())
        )
    return value_counts


def assign_bins(matrix: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Return the bin index of each value in a feature matrix."""
    columns = np.where(np.isnan(matrix), -np.inf, matrix).T
    return np.column_stack(
        [
            np.searchsorted(bounds, column)
            for bounds, column in zip(edges, columns, strict=True)
        ]
    )
