"""Text corpus preprocessing for language model training: filtering, deduplication, formatting and tokenization.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns. Annotating operators preserve all
other columns, but overwrite any existing column that has the same name as an output column. No other part of
the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
