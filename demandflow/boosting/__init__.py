"""Gradient-boosted regression trees, trained on Spark.

Spark ML's ``GBTRegressor`` is unsuitable for retraining: it has no L1 penalty on leaves, which the
hyperparameter search tunes, it rejects missing feature values, and it scans the data separately for every model.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
