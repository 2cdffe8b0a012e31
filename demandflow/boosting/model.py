"""A fitted gradient-boosted tree model."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from demandflow.boosting.settings import Settings
from demandflow.boosting.trees import Tree


@dataclass(frozen=True, eq=False)
class Model:
    """A tree ensemble and its training metadata. A prediction is ``start`` plus one leaf value from each tree."""

    settings: Settings
    trees: Sequence[Tree]
    n_features: int
    n_train: int
    label_mean: float
    train_mae: float
    start: float = 0.0

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return the prediction for each row of a feature matrix. NaN marks a missing value."""
        if matrix.shape[1] != self.n_features:
            raise ValueError(
                f"The model takes {self.n_features} features, not {matrix.shape[1]}"
            )
        return sum((tree.value[tree.leaves(matrix)] for tree in self.trees), self.start)


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a non-empty batch of equal-length arrays to a matrix, mapping null elements to NaN."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def to_list_array(values: pa.Array | np.ndarray, length: int) -> pa.ListArray:
    """Group consecutive values into lists of the given length."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, length, dtype=np.int32), values
    )
