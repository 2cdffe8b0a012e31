"""Build training examples with a ``channel``, a sampling ``key``, a ``label`` and a ``features`` array."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull

from demandflow.operators.encoding import fit_dictionaries
from demandflow.operators.features import encoded_rows
from demandflow.operators.history import SalesHistory
from demandflow.placement import spread
from demandflow.schema import CELL_KEY, FEATURES, TRAIN, feature_names
from demandflow.session import checkpoint
from demandflow.sources.channels import parse_lines
from demandflow.sources.tables import SnapshotTable


def scan_channels(
    lines: DataFrame, output: str, n_features: int = len(FEATURES)
) -> DataFrame:
    """Parse channel lines once. Those with a problem also go to ``<output>/unusable_lines``, with text and file."""
    parsed = parse_lines(spread(lines), n_features)
    parsed = checkpoint(
        parsed.withColumn("line", expr("if(problem IS NULL, NULL, line)"))
    )
    invalid_lines = parsed.where("problem IS NOT NULL").select(
        "line_id", "channel", "file_name", "line", "problem"
    )
    SnapshotTable(lines.sparkSession, f"{output}/unusable_lines").write(invalid_lines)
    return parsed.select("line_id", "channel", "problem", "label", "features")


def load_examples(
    lines: DataFrame, output: str, n_features: int = len(FEATURES)
) -> DataFrame:
    """Load valid channel lines as examples and quarantine the invalid ones."""
    valid_lines = scan_channels(lines, output, n_features).where("problem IS NULL")
    return valid_lines.selectExpr("* EXCEPT (problem)", "line_id AS key")


def build_labelled_rows(encoded_history: SalesHistory, channel: Column) -> DataFrame:
    """Build feature rows from an encoded history, dropping those without a label or a ``channel``."""
    return (
        encoded_rows(encoded_history)
        .withColumn("channel", channel)
        .dropna(subset=["value", "channel"])
    )


def to_examples(features_df: DataFrame) -> DataFrame:
    """Convert feature rows to examples, inferring the lags from the column names."""
    lags = [
        int(column.removeprefix("lag_"))
        for column in features_df.columns
        if column.startswith("lag_")
    ]
    features_sql = f"array({', '.join(f'double({name})' for name in feature_names(lags))}) AS features"
    return features_df.selectExpr(
        "*", f"struct({', '.join(CELL_KEY)}) AS key", "value AS label", features_sql
    )


class ExampleSets:
    """Examples built from the sales history, stored in ``<output>/examples``, and their encoding dictionaries."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.rows = SnapshotTable(spark, f"{output}/examples")
        self.dictionaries = SnapshotTable(spark, f"{output}/dictionaries")

    def encode(self, history: SalesHistory, channel: Column) -> DataFrame:
        """Fit dictionaries on the training rows only, save them, and return encoded :func:`build_labelled_rows` output.

        Only the encoded series are checkpointed; the long-format rows are faster to recompute than to write and read.
        """
        labels = history.labels_where(isnotnull("value") & (channel == TRAIN))
        dictionaries = self.dictionaries.write(fit_dictionaries(labels, by=history.by))
        return build_labelled_rows(
            history.encoded(dictionaries).checkpointed(), channel
        )

    def build(self, history: SalesHistory, channel: Column) -> None:
        """Write the rows returned by :meth:`encode`."""
        self.rows.write(self.encode(history, channel))

    def examples(self) -> DataFrame:
        """Read the stored rows as examples."""
        return to_examples(self.rows.read())
