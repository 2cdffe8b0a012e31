"""From raw documents to tokens: keep identified languages, drop toxic texts, near duplicates and benchmark leaks.

Each stage is a function of ``(spark, docs, sf_dir)``. It processes the output of the previous stage, and reads
training examples and the benchmark from the data directory ``sf_dir``. All stages but the last only filter
``docs``. The first stage drops null and empty texts, and the third drops duplicate rows. Empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from demandflow.llm.decontamination import drop_contaminated
from demandflow.llm.language import drop_unidentified
from demandflow.llm.queries import (
    prepare_for_text_processing,
    train_language_model,
    compute_token_digests,
    train_toxicity_model,
)
from demandflow.llm.simhash import drop_near_duplicates
from demandflow.llm.toxicity import drop_toxic
from demandflow.session import build_session, new_workspace_path
from demandflow.sources.inputs import read_table
from demandflow.sources.tables import SnapshotTable


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that fail language identification, including all that are null or contain no letters."""
    return drop_unidentified(
        prepare_for_text_processing(docs), train_language_model(spark, sf_dir)
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Null text is scored as an empty string."""
    return drop_toxic(
        prepare_for_text_processing(docs), train_toxicity_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(prepare_for_text_processing(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(
        prepare_for_text_processing(docs), read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text. Null text has no ids."""
    return compute_token_digests(prepare_for_text_processing(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's result.

    Each result is written as Parquet under ``output``, by default a new directory in the shared workspace, and read
    back by the next stage. Rerunning with the same ``output`` resumes after the last completed stage.
    """
    output = output or new_workspace_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = SnapshotTable(spark, f"{output}/{name}")
        docs = (
            table.read() if table.exists() else table.write(stage(spark, docs, sf_dir))
        )
    return docs


def stage_counts(
    spark: SparkSession, sf_dir: str, output: str
) -> list[tuple[str, int, int]]:
    """Return the name, input row count and output row count of each stage of a completed run."""
    tables = [read_table(spark, sf_dir, "documents")]
    tables += [SnapshotTable(spark, f"{output}/{name}").read() for name, _ in STAGES]
    row_counts = [table.count() for table in tables]
    return [
        (name, n_input, n_output)
        for (name, _), n_input, n_output in zip(STAGES, row_counts, row_counts[1:])
    ]


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's document counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder for each stage's result; name it again to resume"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    run(spark, args.data, args.output)
    for name, n_input, n_output in stage_counts(spark, args.data, args.output):
        print(f"{name}: kept {n_output:,} of {n_input:,} documents")


if __name__ == "__main__":
    main()
