"""Gradient boosting hyperparameters and hyperparameter search limits."""

from dataclasses import dataclass

from demandflow.schema import SEED

# The hyperparameter search space, the maximum number of trials, and the time limit per trial.
SEARCH_RANGES = {
    "eta": (0.0, 1.0),
    "alpha": (0.0, 2.0),
    "min_child_weight": (1.0, 10.0),
    "max_depth": (10, 20),
}
MAX_TRIALS = 5
MAX_TRIAL_SECONDS = 86_400

# Caps a tree at about two million nodes, which bounds model size regardless of the training data.
DEPTH_LIMIT = 20
# A bin index must fit in one byte.
BIN_LIMIT = 256


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for boosted regression trees with squared error loss.

    Attributes:
        eta: The learning rate, which scales every leaf value.
        alpha: The L1 penalty, which shrinks a leaf's sum of residuals towards zero.
        min_child_weight: The minimum number of sampled rows in each child of a split.
        max_depth: The maximum number of splits between a tree's root and a leaf.
        n_rounds: The number of trees.
        subsample: The fraction of rows used to select splits, resampled for each tree.
        seed: The random seed for row sampling.
        n_bins: The maximum number of bins per feature, including one for missing values. Values
            that are equal to four significant digits share a bin.
        start: The base score, or prediction before the first tree. Defaults to the mean training label.
    """

    eta: float = 0.1
    alpha: float = 0.0
    min_child_weight: float = 10.0
    max_depth: int = 10
    n_rounds: int = 20
    subsample: float = 0.7
    seed: int = SEED
    n_bins: int = BIN_LIMIT
    start: float | None = None

    def __post_init__(self) -> None:
        rules = {
            "eta must be above 0 and at most 1": 0 < self.eta <= 1,
            "alpha must not be negative": self.alpha >= 0,
            "min_child_weight must be at least 1": self.min_child_weight >= 1,
            f"max_depth must be from 1 to {DEPTH_LIMIT}": 1
            <= self.max_depth
            <= DEPTH_LIMIT,
            "n_rounds must be at least 1": self.n_rounds >= 1,
            "subsample must be above 0 and at most 1": 0 < self.subsample <= 1,
            f"n_bins must be from 3 to {BIN_LIMIT}": 3 <= self.n_bins <= BIN_LIMIT,
        }
        violations = [rule for rule, is_valid in rules.items() if not is_valid]
        if violations:
            raise ValueError(f"Invalid {self}: {'; '.join(violations)}")


DEFAULT_SETTINGS = Settings()
