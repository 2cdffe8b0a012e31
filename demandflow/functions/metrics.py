"""Column expressions for prediction errors, training run metrics and model approval."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, nanvl, when

# A model is served only if its mean absolute error, in units sold, is strictly below this threshold.
APPROVAL_THRESHOLD = 0.9

# Approval statuses of a registered model.
PENDING = "PendingManualApproval"
APPROVED = "Approved"
REJECTED = "Rejected"

# Metric names reported by a training run.
TRAIN_MAE = "train:mae"
VALIDATION_MAE = "validation:mae"
OBJECTIVE = "ObjectiveMetric"


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every other value."""
    return nanvl(column, lit(None).cast("double"))


def absolute_error() -> Column:
    """Return a logged prediction's absolute error; null if it is not finite or the actual ``value`` is missing."""
    return when(
        F.abs("prediction") < float("inf"), F.abs(col("value") - col("prediction"))
    )


def get_metric_entries(name: str) -> Column:
    """Return the entries of a run's ``metrics`` that match ``name`` exactly, preserving their order."""
    return F.filter("metrics", lambda entry: entry["metricname"] == name)


def get_metric(name: str) -> Column:
    """Return the value of a run's first metric named ``name``, or null if it is missing, null or NaN."""
    return nan_to_null(get(get_metric_entries(name), 0)["value"])


def round_metric(mean_error: Column | str) -> Column:
    """Round a mean so that floating-point noise from summation order does not affect threshold comparisons."""
    return F.round(mean_error, 9)


def approval(error: Column, threshold: float = APPROVAL_THRESHOLD) -> Column:
    """Return a model's approval status. A null error leaves the model pending manual approval."""
    return (
        when(error.isNull(), PENDING)
        .when(error < threshold, APPROVED)
        .otherwise(REJECTED)
    )
