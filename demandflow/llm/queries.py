"""Corpus queries, each a function of ``(spark, data_dir)`` that applies one operator to a full table.

Large outputs, such as token ids, are reduced to digests that can be compared between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from demandflow.llm import bpe
from demandflow.llm.decontamination import with_benchmark_matches
from demandflow.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from demandflow.llm.licenses import scan_licenses
from demandflow.llm.search import find_top_k
from demandflow.llm.simhash import group_near_duplicates
from demandflow.llm.texts import MAX_SLICE_BYTES
from demandflow.llm.token_files import read_token_files, write_token_files
from demandflow.llm.tokenizing import get_tokenizer_path
from demandflow.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from demandflow.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from demandflow.placement import spread
from demandflow.session import new_workspace_path
from demandflow.sources.inputs import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Rules for URLs with a known verdict. Matching URLs are also the training data for classifying the rest.
URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# License names whose occurrences are counted in the license report.
BASE_LICENSE_NAMES = ("under the mit license", "apache license version 2", "cc by nc")

# Vectors whose id is a multiple of this stride are used as search queries.
QUERY_STRIDE = 50

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_for_text_processing(documents: DataFrame) -> DataFrame:
    """Distribute stored documents across all cores, even if the input is a single partition.

    Also sets a small Arrow batch size unless the session already configures one. Spark's default of 64 MB
    is too large for a small executor, because each task holds several copies of a batch off-heap.
    """
    conf = documents.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        conf.set(_ARROW_BATCH_BYTES, MAX_SLICE_BYTES * 3 // 4)
    return spread(documents)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table and prepare it for text processing."""
    return prepare_for_text_processing(read_table(spark, data_dir, "documents"))


def train_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language identification model, holding out one fifth of the documents."""
    return fit_language_model(
        read_table(spark, data_dir, "documents").where(~_is_language_holdout())
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model, holding out one third of the labels."""
    labels = read_table(spark, data_dir, "labels").where(~_is_toxicity_holdout())
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def compute_token_digests(documents: DataFrame) -> DataFrame:
    """Return each document's word-BPE ``token_ids``, token count, and SHA-256 digests of the ids and decoded text."""
    return bpe.round_trip(documents, get_tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a tree model trained on the rule-matched URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, fit_url_model(apply_rules(pages, URL_RULES)), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count, maximum similarity and match positions."""
    annotated = with_benchmark_matches(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return annotated.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").alias("n_items"),
        zeroifnull(array_max("matches.similarity")).alias("similarity"),
        "matches",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability, and a holdout flag."""
    predictions = identify_languages(
        read_documents(spark, data_dir), train_language_model(spark, data_dir)
    )
    return predictions.select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector selected by ``QUERY_STRIDE``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_top_k(vectors.where(col("vec_id") % QUERY_STRIDE == 0), vectors, k=5)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_token_digests` on all documents and drop the token ids."""
    return compute_token_digests(read_documents(spark, data_dir)).drop("token_ids")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and CRC-32."""
    output_dir = new_workspace_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path(BYTE_TOKENIZER),
        end_id=0,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, and a holdout flag."""
    scored = score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the positions and labels of each document's base license matches, and list all its license labels."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    scanned = scanned.withColumn(
        "base",
        F.filter("licenses", lambda span: span["name"].isin(*BASE_LICENSE_NAMES)),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        _format_labels("base.label").alias("base_labels"),
        _format_labels("licenses.label").alias("labels"),
        "score",
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _is_language_holdout() -> Column:
    return _assign_fold(5) == 0


def _is_toxicity_holdout() -> Column:
    return _assign_fold(3) == 1


def _format_labels(labels_col: str) -> Column:
    return array_join(sort_array(array_distinct(labels_col)), ",")
