"""Synthetic texts and small DataFrames for the corpus tests."""

import random
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import duckdb_over, make_df

# Synthetic edge cases for word splitting, lowercasing, normalisation and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "12 345 !!!",
    "one",
    "Two  words",
    "It's THEY'LL we'd, 'quoted'. e.g.,x...y",
    "ÉCOLE École e\u0301cole İstanbul ΟΔΟΣ Straße ǅ ﬁ",
    "日本語のテキスト、句読点。 한국어 \u1112\u1161\u11ab",
    "tab\there\nline\n\n\n  indented   spaces \u00a0 wide\u3000 \u2003gap\x85 end ",
    "nul\x00byte \x1c\x1f \ufeff \U0001f642\u200d\U0001f642 \u0301",
    "a  <|endoftext|>b <|startoftext|> <|ENDOFTEXT|>\u00a0 <|endoftext|>",
]


def make_random_words(
    count: int, seed: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate ``count`` random words of three to eight letters."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def make_random_text(
    count: int, seed: int, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate a text of ``count`` random words."""
    return " ".join(make_random_words(count, seed, alphabet))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_documents_from_rows(spark, enumerate(texts))


def make_documents_from_rows(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, coalesced to two partitions."""
    return make_df(spark, "doc_id long, text string", rows).coalesce(2)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.withColumns({name: lit(name) for name in names})


def to_text_array(texts: Sequence[str | None]) -> pa.Array:
    """Convert texts to the Arrow array that a task passes to an operator, with nulls as empty strings."""
    return pa.array([text or "" for text in texts], pa.large_string())


def load_sample_texts(data_dir: str) -> dict[int, str]:
    """Load the sample texts, keyed and ordered by ``doc_id``, with nulls as empty strings."""
    return dict(
        duckdb_over(data_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1")
        .fetchall()
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
