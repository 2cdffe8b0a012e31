"""Dictionary encoding for categorical columns, with codes assigned by descending frequency.

The codes match Spark ML's ``StringIndexer`` with ``handleInvalid="keep"``. All columns are fitted in a
single pass, and dictionaries are stored as DataFrames, so they need not fit in one machine's memory.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from demandflow.functions.text import array_literal, quoted
from demandflow.operators.groups import with_row_number
from demandflow.placement import (
    MAX_BROADCAST_BYTES,
    ROW_OVERHEAD_BYTES,
    materialize_and_broadcast_if_small,
)
from demandflow.schema import code_names
from demandflow.session import checkpoint

# Dictionaries with at most this many labels are inlined as array literals to avoid a join.
MAX_INLINE_LABELS = 64

_EMPTY_DICTIONARY_STATS = Row(n_labels=0, n_bytes=0, leading=[])


def extract_weighted_labels(
    df: DataFrame, columns: Sequence[str], weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into non-null string labels, each with a row count of ``weight``."""
    structs = ", ".join(
        f"named_struct('column_name', '{column}', 'label', string({column}))"
        for column in columns
    )
    weighted = df.withColumn("n_rows", weight).selectExpr(
        *by, "bigint(n_rows) AS n_rows", f"inline(array({structs}))"
    )
    return weighted.where("label IS NOT NULL AND n_rows > 0")


def fit_dictionaries(*labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Assign 0-based codes to the output of :func:`extract_weighted_labels` by descending frequency.

    Ties are broken by code point order. Returns ``column_name``, ``label``, ``n_rows`` and ``code``,
    fitted separately for each ``by`` group.
    """
    group_keys = [*by, "column_name"]
    counts = (
        reduce(DataFrame.unionByName, labels)
        .groupBy(*group_keys, "label")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    return with_row_number(
        checkpoint(counts), "code", group_keys, [desc("n_rows"), "label"], start=0
    )


class Encoder:
    """Applies fitted dictionaries. Null and unseen labels map to one extra code equal to the dictionary size."""

    def __init__(self, dictionaries: DataFrame, by: Sequence[str] = ()) -> None:
        self._dictionaries = dictionaries
        self._by = list(by)
        inline_predicate = "false" if by else f"code < {MAX_INLINE_LABELS}"
        summaries = dictionaries.groupBy("column_name").agg(
            expr("count(*) AS n_labels"),
            expr(f"sum(octet_length(label) + {ROW_OVERHEAD_BYTES}) AS n_bytes"),
            expr(
                f"sort_array(collect_list(if({inline_predicate}, struct(code, label), NULL))).label AS leading"
            ),
        )
        self._summaries = {row.column_name: row for row in summaries.collect()}

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_encoded`` for each of ``columns``."""
        select_exprs = [quoted(column) for column in df.columns]
        inline_labels = []
        if self._by:
            sizes = [
                expr(f"count_if(column_name = '{column}') AS _size_{column}")
                for column in columns
            ]
            df = df.join(
                materialize_and_broadcast_if_small(
                    self._dictionaries.groupBy(*self._by).agg(*sizes)
                ),
                self._by,
                "left",
            )
        for column, output_name in zip(columns, code_names(columns)):
            summary = self._summaries.get(column, _EMPTY_DICTIONARY_STATS)
            if len(summary.leading) == summary.n_labels:
                code_expr = f"nullif(array_position(_inline[{len(inline_labels)}], string({column})), 0) - 1"
                inline_labels.append(summary.leading)
            else:
                code_expr, df = f"_code_{column}", self._join_codes(
                    df, column, summary.n_bytes
                )
            dictionary_size = f"_size_{column}" if self._by else summary.n_labels
            select_exprs.append(
                f"double(coalesce({code_expr}, {dictionary_size}, 0)) AS {output_name}"
            )
        return df.withColumn(
            "_inline", array_literal(inline_labels, "array<string>")
        ).selectExpr(*select_exprs)

    def _join_codes(self, df: DataFrame, column: str, n_bytes: int) -> DataFrame:
        lookup = self._dictionaries.where(f"column_name = '{column}'").selectExpr(
            *self._by, "label AS _label", f"code AS _code_{column}"
        )
        if n_bytes <= MAX_BROADCAST_BYTES:
            lookup = broadcast(lookup)
        return df.withColumn("_label", expr(f"string({column})")).join(
            lookup, [*self._by, "_label"], "left"
        )
