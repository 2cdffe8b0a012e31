"""A toxicity classifier regularized with counterfactual logit pairing (Garg et al., AIES 2019).

Frequently targeted groups appear mostly in toxic training texts, so a naive classifier learns to flag their
identity terms. To reduce this bias, each labelled sentence containing an identity term is paired with a
counterfactual that mentions other groups, and training penalizes the difference between their logits.

The classifier is a logistic regression on words and their stems of several lengths, so it generalizes to unseen
word forms. Term counts are scaled sublinearly and normalized by text length: one insult flags a short text, a
long text needs several, and distinct insults weigh more than a repeated one. Both the training sample and the
vocabulary are bounded in size. Spark scores full texts without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from demandflow.llm.sampling import sample_by_label
from demandflow.llm.texts import (
    TokenizedTexts,
    release_memory,
    slice_by_size,
    split_words,
    iter_text_slices,
    make_text_udf,
)

THRESHOLD = 0.7

# Neutral terms for groups of people. Terms in the same category (tuple) are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
    ),
    (
        "mexican",
        "american",
        "chinese",
        "indian",
        "japanese",
        "canadian",
        "nigerian",
        "german",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("blind", "deaf", "disabled", "autistic", "sighted", "nondisabled"),
    ("elderly", "young", "teenage"),
)

STEM_LENGTHS = range(3, 9)
MAX_TERMS = 20_000

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")
# Feature selection threshold for a term's G statistic against the label (p = 0.001).
_MIN_G_STATISTIC = 10.83
_L1, _L2 = 0.01, 0.003
_N_STEPS = 1000
# Words and their stems use about 30 times as much memory as the raw text.
_BYTES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model with one weight per term. A term is a word, or a stem followed by a hyphen."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            _sigmoid(
                self.bias + _build_feature_matrix(texts, self.terms).times(self.weights)
            )
        )


class _Matrix(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed(self) -> "_Matrix":
        return _Matrix(self.column, self.row, self.value, self.shape[::-1])

    def merged(self) -> "_Matrix":
        """Return the matrix with duplicate entries summed and zeros removed."""
        flat_indices, inverse = np.unique(
            self.row * self.shape[1] + self.column, return_inverse=True
        )
        values = np.bincount(inverse, self.value, len(flat_indices))
        return _Matrix(
            *np.divmod(flat_indices[values != 0], self.shape[1]),
            values[values != 0],
            self.shape,
        )

    def curvature(self) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix."""
        abs_matrix = self._replace(value=np.abs(self.value))
        return abs_matrix.transposed().times(abs_matrix.times(np.ones(self.shape[1])))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    counterfactual_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_rows: int = 20_000,
    max_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` (0 or 1) from the document texts, joined on ``doc_id``.

    Training uses a sample of full texts capped at ``max_rows`` and ``max_bytes``, half of it toxic if enough
    examples exist. ``counterfactual_weight`` weights the squared logit difference of one counterfactual pair
    relative to the log loss of one text; 0 disables pairing. Other label values are ignored. If there are no
    valid labels, every score is 0.5.
    """
    labels = labels.select("doc_id", col("toxic").cast("int").alias("label")).where(
        "label IN (0, 1)"
    )
    texts, targets = sample_by_label(documents, labels, max_rows, max_bytes)
    originals, counterfactuals = build_counterfactual_pairs(texts, identity_terms)
    # Every identity term needs a weight so that the penalty can equalize the terms within a category.
    identity_vocabulary = pa.array(
        [term for category in identity_terms for term in category], pa.large_string()
    )
    terms = pc.unique(
        pa.concat_arrays(
            [_select_predictive_terms(texts, targets), identity_vocabulary]
        )
    )

    original_features = _build_feature_matrix(originals, terms)
    counterfactual_features = _build_feature_matrix(counterfactuals, terms)
    feature_diffs = _Matrix(
        np.append(original_features.row, counterfactual_features.row),
        np.append(original_features.column, counterfactual_features.column),
        np.append(-original_features.value, counterfactual_features.value)
        * np.sqrt(counterfactual_weight),
        original_features.shape,
    )
    return ToxicityModel(
        terms,
        *_minimise_loss(
            _build_feature_matrix(texts, terms), targets, feature_diffs.merged()
        ),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each full text, and ``predicted``, which is 1 if ``score >= threshold``.

    A null or empty text gets the same score as a text with none of the model's terms.
    """
    score = make_text_udf(model.score, "double")("text")
    return documents.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return documents.where(make_text_udf(model.score, "double")("text") < threshold)


def build_counterfactual_pairs(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> tuple[pa.Array, pa.Array]:
    """Return the lowercased sentences that contain identity terms, and copies with each such term replaced.

    Replacements are chosen round-robin from the other terms in the same category.
    """
    replacements = {
        term: [other for other in category if other != term]
        for category in identity_terms
        for term in category
    }
    counters = {term: count() for term in replacements if replacements[term]}

    def replace_term(match: re.Match) -> str:
        word = match[0]
        return (
            replacements[word][next(counters[word]) % len(replacements[word])]
            if word in counters
            else word
        )

    sentences = (
        sentence
        for text in texts
        for sentence in _SENTENCE_PATTERN.findall(text.as_py().lower())
    )
    originals = [
        sentence
        for sentence in sentences
        if not counters.keys().isdisjoint(_WORD_PATTERN.findall(sentence))
    ]
    counterfactuals = [
        _WORD_PATTERN.sub(replace_term, sentence) for sentence in originals
    ]
    return pa.array(originals, pa.large_string()), pa.array(
        counterfactuals, pa.large_string()
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _iter_terms(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each stem length. A stem is null unless the word exceeds that length."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for stem_length in STEM_LENGTHS:
        longer_words = pc.if_else(pc.greater(lengths, stem_length), vocabulary, None)
        yield pc.utf8_replace_slice(
            longer_words, stem_length, np.iinfo(np.int32).max, "-"
        )


def _counts(words: TokenizedTexts, terms: pa.Array) -> _Matrix:
    """Count the occurrences of each term in each text."""
    term_ids = np.array(
        [
            pc.index_in(candidates, terms).fill_null(-1)
            for candidates in _iter_terms(words.vocabulary)
        ]
    )
    positions = np.flatnonzero((term_ids >= 0).any(axis=0)[words.index])
    n_texts = len(words.offsets) - 1
    text_indices = np.searchsorted(words.offsets, positions, "right") - 1
    word_counts = _Matrix(
        text_indices,
        words.index[positions],
        np.ones(len(positions)),
        (n_texts, len(words.vocabulary)),
    ).merged()
    variant_indices, entry_indices = np.nonzero((term_ids >= 0)[:, word_counts.column])
    column = term_ids[variant_indices, word_counts.column[entry_indices]]
    return _Matrix(
        word_counts.row[entry_indices],
        column,
        word_counts.value[entry_indices],
        (n_texts, len(terms)),
    ).merged()


def _tokenize_slices(texts: pa.Array) -> Iterator[tuple[int, TokenizedTexts]]:
    """Yield the row offset and tokenized texts of each slice. Empty input yields one empty slice."""
    row_offset = 0
    for text_slice in (
        iter_text_slices(texts, _BYTES_AT_ONCE) if len(texts) else [texts]
    ):
        yield row_offset, split_words(text_slice)
        row_offset += len(text_slice)
    release_memory()


def _tokenize_labelled_slices(
    texts: pa.Array, label_mask: np.ndarray
) -> Iterator[TokenizedTexts]:
    """Tokenize the texts selected by ``label_mask``, copying only one slice at a time."""
    indices = np.flatnonzero(label_mask)
    for index_slice in slice_by_size(
        pc.binary_length(texts).to_numpy()[indices], _BYTES_AT_ONCE
    ):
        yield split_words(texts.take(indices[index_slice]))
        release_memory()


def _build_feature_matrix(texts: pa.Array, terms: pa.Array) -> _Matrix:
    parts = []
    for row_offset, words in _tokenize_slices(texts):
        row, column, term_counts, _ = _counts(words, terms)
        parts.append(
            (
                row_offset + row,
                column,
                np.sqrt(term_counts / np.sqrt(np.diff(words.offsets)[row])),
            )
        )
    return _Matrix(*map(np.concatenate, zip(*parts)), (len(texts), len(terms)))


def _select_predictive_terms(texts: pa.Array, targets: np.ndarray) -> pa.Array:
    """Select the terms that are significantly more common in toxic texts, ordered by descending G statistic."""
    terms, n_toxic = pa.array([], pa.large_string()), np.zeros(0, np.int64)
    for words in _tokenize_labelled_slices(texts, targets == 1):
        slice_terms = pc.unique(
            pa.chunked_array(_iter_terms(words.vocabulary))
        ).drop_null()
        n_texts = _compute_document_frequencies(words, slice_terms)
        slice_indices = pc.index_in(terms, slice_terms).fill_null(-1).to_numpy()
        n_toxic[slice_indices >= 0] += n_texts[slice_indices[slice_indices >= 0]]
        new_indices = np.delete(
            np.arange(len(slice_terms)), slice_indices[slice_indices >= 0]
        )
        terms, n_toxic = pa.concat_arrays(
            [terms, slice_terms.take(new_indices)]
        ), np.append(n_toxic, n_texts[new_indices])
    # Most terms are too rare to be significant even if no non-toxic text has them, so prune them before that scan.
    is_candidate = (
        _compute_g_statistic(np.arange(targets.sum() + 1), 0, targets)
        >= _MIN_G_STATISTIC
    )
    candidates = (
        pa.table({"term": terms, "n_texts": n_toxic})
        .filter(is_candidate[n_toxic])
        .sort_by("term")
    )

    terms = candidates["term"].combine_chunks()
    n_non_toxic = sum(
        _compute_document_frequencies(words, terms)
        for words in _tokenize_labelled_slices(texts, targets == 0)
    )
    g_statistics = _compute_g_statistic(
        candidates["n_texts"].to_numpy(), n_non_toxic, targets
    )
    top_indices = np.argsort(-g_statistics, kind="stable")[:MAX_TERMS]
    return terms.take(top_indices[g_statistics[top_indices] >= _MIN_G_STATISTIC])


def _compute_document_frequencies(words: TokenizedTexts, terms: pa.Array) -> np.ndarray:
    return np.bincount(_counts(words, terms).column, minlength=len(terms))


def _compute_g_statistic(
    n_toxic: np.ndarray, n_non_toxic: np.ndarray | int, targets: np.ndarray
) -> np.ndarray:
    """Compute G statistics from per-class document frequencies. Terms associated with non-toxic texts get zero."""
    n_texts = n_toxic + n_non_toxic
    split_log_likelihood = _log_likelihood(n_toxic, n_texts) + _log_likelihood(
        targets.sum() - n_toxic, len(targets) - n_texts
    )
    return (
        2
        * (split_log_likelihood - _log_likelihood(targets.sum(), len(targets)))
        * (n_toxic * len(targets) > n_texts * targets.sum())
    )


def _log_likelihood(n_toxic: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
    """Compute the Bernoulli log-likelihood of ``n_toxic`` toxic texts out of ``n_texts`` at the observed rate."""
    return sum(
        n * np.log(np.maximum(n, 1) / np.maximum(n_texts, 1))
        for n in (n_toxic, n_texts - n_toxic)
    )


def _minimise_loss(
    features: _Matrix, targets: np.ndarray, feature_diffs: _Matrix
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to minimize the sum of log loss, squared logit differences and an elastic net penalty.

    Uses accelerated projected gradient descent. Weights are constrained to be non-negative, so adding benign words
    cannot cancel out an insult. A pseudocount of 0.5 per class keeps the bias finite.
    """
    n_terms = features.shape[1]
    curvature = np.append(
        features.curvature() / 2 + 2 * feature_diffs.curvature() + _L2,
        (len(targets) + 1) / 2,
    )
    lower_bounds = np.append(np.zeros(n_terms), -np.inf)
    params = lookahead = np.zeros(n_terms + 1)
    for step in range(_N_STEPS):
        weights, bias = lookahead[:-1], lookahead[-1]
        errors = _sigmoid(bias + features.times(weights)) - targets
        pairing_gradient = 2 * feature_diffs.transposed().times(
            feature_diffs.times(weights)
        )
        gradient = np.append(
            features.transposed().times(errors)
            + pairing_gradient
            + _L1
            + _L2 * weights,
            errors.sum() + _sigmoid(bias) - 0.5,
        )
        previous_params = params
        params = np.maximum(lookahead - gradient / curvature, lower_bounds)
        lookahead = params + step / (step + 3) * (params - previous_params)
    return params[:-1], float(params[-1])
