"""Allow or block URLs using rules, falling back to boosted trees on lexical features when no rule matches.

Parsing, features, training and scoring are all Spark SQL expressions; no Python runs on the executors.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
    zeroifnull,
)

from demandflow.llm.url_trees import BoostedTrees, BoostingSettings, fit_trees
from demandflow.placement import materialize_and_broadcast_if_small
from demandflow.session import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# SQL expressions over the non-null columns url, host and path.
_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "n_hyphens": "regexp_count(url, '-')",
    "n_parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
    "entropy": """round(aggregate(
        transform(
            array_remove(array_distinct(split(url, '')), ''),
            letter -> 1 - length(replace(url, letter)) / length(url)),
        0D, (bits, share) -> bits - share * log2(share)), 6)""",
}

# Each URL suffix produces two features: its relative frequency among the labelled URLs, and its block rate.
_SUFFIXES = {
    "top_domain": "substring_index(regexp_replace(host, ':[0-9]*$', ''), '.', -1)",
    "domain": "substring_index(regexp_replace(host, ':[0-9]*$', ''), '.', -2)",
    "extension": "lower(regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$'))",
}

# Pseudocount for smoothing a suffix's block rate towards the global rate. A suffix with fewer URLs than
# this is treated as unknown to avoid target leakage.
_PRIOR_URLS = 5

FEATURES = (
    *_LEXICAL_FEATURES,
    *(
        f"{suffix}_{metric}"
        for suffix in _SUFFIXES
        for metric in ("share", "block_rate")
    ),
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class SuffixStatistics:
    """A ``(suffix, share, block_rate)`` lookup table for each suffix type, and the global block rate."""

    tables: dict[str, DataFrame]
    block_rate: float


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees over :data:`FEATURES` and the suffix statistics used to train them."""

    suffixes: SuffixStatistics
    trees: BoostedTrees


def apply_rules(pages: DataFrame, rules: Iterable[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (both null if no rule matches).

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased. The path
    runs from there to ``?``, ``#`` or the end. Both are empty if ``url`` is null or has no ``://``. Among matching
    rules of equal length, block rules take precedence, and remaining ties are broken by input order.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": translate(host, _UPPER_CASE, _UPPER_CASE.lower()), "path": path}
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    null_string = lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": coalesce(
                *(
                    when(_matches_rule(rule), rule.host + rule.path)
                    for rule in sorted_rules
                ),
                null_string,
            ),
            "verdict": coalesce(
                *(when(_matches_rule(rule), rule.verdict) for rule in sorted_rules),
                null_string,
            ),
        }
    )


def fit_url_model(
    labelled_urls: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> UrlModel:
    """Train on all ``(url, verdict)`` rows with an allow or block verdict, including duplicates.

    If there are no such rows, the model allows every URL.
    """
    labelled_urls = labelled_urls.where(col("verdict").isin(ALLOW, BLOCK))
    labelled_urls = labelled_urls.select(
        "url", (col("verdict") == BLOCK).cast("int").alias("label")
    )
    examples = checkpoint(
        _extract_lexical_features(apply_rules(labelled_urls, ()), "label")
    )
    suffix_stats = _compute_suffix_statistics(examples)
    return UrlModel(
        suffix_stats,
        fit_trees(_with_suffix_statistics(examples, suffix_stats), FEATURES, settings),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the columns from :func:`apply_rules` and the model's ``block_probability`` to every row.

    A matching rule determines ``verdict``. Otherwise, URLs scoring above ``threshold`` are blocked and the rest are
    allowed. A null URL is scored as an empty string. Input columns are preserved unless they share a name with an
    output column, in which case they are overwritten.
    """
    with_rules = apply_rules(pages.drop("block_probability"), rules)
    features = _with_suffix_statistics(
        _extract_lexical_features(with_rules, struct("*").alias("page")), model.suffixes
    )
    scored = features.select(
        "page.*", model.trees.probability().alias("block_probability")
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def _matches_rule(rule: UrlRule) -> Column:
    return concat(lit("."), "host").endswith(f".{rule.host}") & col("path").startswith(
        rule.path
    )


def _extract_lexical_features(
    parsed: DataFrame, passthrough_column: Column | str
) -> DataFrame:
    """Return ``passthrough_column`` with the lexical features and suffixes of each URL."""
    urls = parsed.select(
        passthrough_column, coalesce("url", lit("")).alias("url"), "host", "path"
    )
    feature_columns = {
        name: expr(sql) for name, sql in (_LEXICAL_FEATURES | _SUFFIXES).items()
    }
    return urls.withColumns(feature_columns).drop("url", "host", "path")


def _compute_suffix_statistics(examples: DataFrame) -> SuffixStatistics:
    n_urls, block_rate = examples.agg(
        greatest(count("*"), lit(1)), zeroifnull(avg("label"))
    ).first()
    tables = {}
    for suffix in _SUFFIXES:
        counts = examples.groupBy(suffix).agg(
            count("*").alias("n_urls"), F.sum("label").alias("n_blocked")
        )
        smoothed_rate = (col("n_blocked") + _PRIOR_URLS * block_rate) / (
            col("n_urls") + _PRIOR_URLS
        )
        tables[suffix] = materialize_and_broadcast_if_small(
            counts.where(col("n_urls") >= _PRIOR_URLS).select(
                suffix,
                (col("n_urls") / n_urls).alias(f"{suffix}_share"),
                smoothed_rate.alias(f"{suffix}_block_rate"),
            )
        )
    return SuffixStatistics(tables, block_rate)


def _with_suffix_statistics(
    urls: DataFrame, suffix_stats: SuffixStatistics
) -> DataFrame:
    for suffix, table in suffix_stats.tables.items():
        defaults = {
            f"{suffix}_share": 0.0,
            f"{suffix}_block_rate": suffix_stats.block_rate,
        }
        urls = urls.join(table, suffix, "left").fillna(defaults)
    return urls
