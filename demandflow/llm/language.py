"""Language identification from averaged hashed subword embeddings and a linear softmax (Joulin et al., EACL 2017).

The model is trained with stochastic gradient descent on a bounded sample. Its size is fixed by the number of
buckets and dimensions (16 MB regardless of corpus size), and Spark scores full texts without a shuffle.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from demandflow.llm.sampling import sample_by_label
from demandflow.llm.texts import (
    NON_LETTER_PATTERN,
    TokenizedTexts,
    to_list,
    sizes_to_offsets,
    concat_ranges,
    release_memory,
    slice_by_size,
    split_words,
    sum_segments,
    make_text_udf,
)

UNDETERMINED = "und"

N_BUCKETS = 1 << 18
N_DIMENSIONS = 16
MAX_SUBWORD_LENGTH = 4

_RESULT_SCHEMA = "lang_pred string, score double, rejected boolean"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_BATCH = 1 << 16

# Excerpt lengths in words. Training on excerpts of varying length lets the model handle short texts too.
_EXCERPT_WORDS = (1, 2, 4, 8, 16, 32)
_EXCERPTS_PER_BATCH = 64
_MIN_STEPS = 300
_EMBEDDING_RATE, _OUTPUT_RATE = 0.5, 0.002
_CALIBRATION_STRIDE = 5
_MAX_THRESHOLD = 0.9


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier over hashed subword embeddings.

    ``embeddings`` has shape (dimensions, buckets). ``output`` has shape (languages, dimensions) and includes
    temperature scaling. Predictions with a probability below ``threshold`` are rejected.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    threshold: float = 0.0

    def logits(self, words: TokenizedTexts) -> np.ndarray:
        """Return logits of shape (languages, texts), embedding each distinct word only once."""
        sums = np.zeros((N_DIMENSIONS, len(words.vocabulary)), np.float32)
        n_subwords = np.zeros(len(words.vocabulary))
        for chunk in slice_by_size(
            pc.utf8_length(words.vocabulary).to_numpy(), _CHARS_PER_BATCH
        ):
            buckets, offsets = hash_subwords(words.vocabulary[chunk])
            sums[:, chunk] = [
                sum_segments(dimension[buckets], offsets)
                for dimension in self.embeddings
            ]
            n_subwords[chunk] = np.diff(offsets)
        totals = np.array([words.totals(dimension) for dimension in sums])
        return self.output @ (totals / np.maximum(words.totals(n_subwords), 1))

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language, its probability and a rejection flag for each text."""
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probabilities = _softmax(
                self.logits(split_words(texts, NON_LETTER_PATTERN))
            )[:, has_letter]
            label_ids[has_letter], scores[has_letter] = probabilities.argmax(
                axis=0
            ), probabilities.max(axis=0)
        rejected = (label_ids == len(self.languages)) | (scores < self.threshold)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays(
            [labels, scores, rejected], ["lang_pred", "score", "rejected"]
        )


class _Excerpts(NamedTuple):
    """Tokenized excerpts, each with a language index and a flag for whether it is held out for calibration."""

    words: TokenizedTexts
    language: np.ndarray
    set_aside: np.ndarray


def fit_language_model(
    documents: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 8 << 20,
    false_rejection_rate: float = 0.002,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a sample capped at ``max_rows`` and ``max_bytes``.

    Every fifth text of each language is held out for calibration. The held-out excerpts determine the softmax
    temperature and a threshold that rejects a fraction ``false_rejection_rate`` of the correct predictions.
    Rows without a language are ignored. With no labelled rows, the model marks every text as undetermined.
    """
    labels = documents.select("doc_id", col("lang").cast("string").alias("label"))
    texts, sampled_labels = sample_by_label(documents, labels, max_rows, max_bytes)
    languages, label_ids = np.unique(sampled_labels, return_inverse=True)
    rng = np.random.default_rng(seed)
    words = split_words(texts, NON_LETTER_PATTERN)
    release_memory()
    excerpts = _split_into_excerpts(words, label_ids, rng)
    # Initialize embeddings to zero so that unseen subwords do not favour any language.
    embeddings = np.zeros((N_DIMENSIONS, N_BUCKETS), np.float32)
    output = rng.standard_normal((len(languages), N_DIMENSIONS), np.float32)
    model = LanguageModel(languages.tolist(), embeddings, output)
    if len(languages) < 2:
        return model
    _run_gradient_descent(model, excerpts, rng)
    return _calibrate_model(model, excerpts, false_rejection_rate)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's full text, adding ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    Texts that are null or contain no letters are labelled ``und`` with score 0 and rejected. All others get one
    of the model's languages, with ties broken alphabetically, and are rejected if they score below the model's
    threshold, for example when written in a script absent from the training data.
    """
    prediction = make_text_udf(model.predict, _RESULT_SCHEMA)("text")
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def drop_unidentified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving the rest unchanged."""
    return documents.where(
        ~make_text_udf(model.predict, _RESULT_SCHEMA)("text")["rejected"]
    )


def hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's character n-grams and return the flattened bucket ids with per-word offsets.

    Words are padded with a space on each side. The padding appears in longer n-grams but not as a unigram.
    """
    padded = "".join([f" {word} " for word in to_list(words)])
    characters = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(words).to_numpy() + 2
    word_offsets = sizes_to_offsets(lengths)
    remaining = np.repeat(word_offsets[1:], lengths) - np.arange(len(characters))

    hashes = np.empty((len(characters), MAX_SUBWORD_LENGTH), np.uint32)
    rolling_hash = np.ones(len(characters), np.uint32)
    for shift in range(MAX_SUBWORD_LENGTH):
        rolling_hash = (rolling_hash + np.roll(characters, -shift)) * _HASH_MULTIPLIER
        rolling_hash ^= rolling_hash >> 15
        hashes[:, shift] = rolling_hash
    is_subword = remaining[:, None] > np.arange(MAX_SUBWORD_LENGTH)
    is_subword[:, 0] = characters != ord(" ")
    n_subwords = (
        sum(np.maximum(lengths - shift, 0) for shift in range(MAX_SUBWORD_LENGTH)) - 2
    )
    return (hashes[is_subword] % N_BUCKETS).astype(np.intp), sizes_to_offsets(
        n_subwords
    )


def _hash_vocabulary(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`hash_subwords` to a non-empty vocabulary in chunks, storing the bucket ids as int32."""
    all_buckets, sizes = [], []
    for chunk in slice_by_size(pc.utf8_length(vocabulary).to_numpy(), _CHARS_PER_BATCH):
        buckets, offsets = hash_subwords(vocabulary[chunk])
        all_buckets.append(buckets.astype(np.int32))
        sizes.append(np.diff(offsets))
    return np.concatenate(all_buckets), sizes_to_offsets(np.concatenate(sizes))


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=0))
    return weights / weights.sum(axis=0)


def _split_into_excerpts(
    words: TokenizedTexts, label_ids: np.ndarray, rng: np.random.Generator
) -> _Excerpts:
    """Split all texts into random-length excerpts that never cross a text boundary."""
    split_points = np.cumsum(rng.choice(_EXCERPT_WORDS, len(words.index)))
    offsets = np.union1d(words.offsets, split_points[split_points < len(words.index)])
    text_ids = np.searchsorted(words.offsets, offsets[:-1], "right") - 1
    is_holdout = np.zeros(len(label_ids), bool)
    for label_id in np.unique(label_ids):
        is_holdout[
            np.flatnonzero(label_ids == label_id)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True
    return _Excerpts(
        words._replace(offsets=offsets), label_ids[text_ids], is_holdout[text_ids]
    )


def _run_gradient_descent(
    model: LanguageModel, excerpts: _Excerpts, rng: np.random.Generator
) -> None:
    """Update the model in place to minimize cross-entropy, for one epoch or more if the training set is small."""
    words = excerpts.words
    train_indices = np.flatnonzero(~excerpts.set_aside)
    if not len(train_indices):
        return
    all_buckets, bucket_offsets = _hash_vocabulary(words.vocabulary)
    n_steps = max(_MIN_STEPS, -(-len(train_indices) // _EXCERPTS_PER_BATCH))
    for step, batch in enumerate(
        np.resize(rng.permutation(train_indices), (n_steps, _EXCERPTS_PER_BATCH))
    ):
        starts = words.offsets[batch]
        stops = words.offsets[batch + 1]
        word_ids = words.index[concat_ranges(starts, stops)]
        bucket_starts = bucket_offsets[word_ids]
        bucket_stops = bucket_offsets[word_ids + 1]
        buckets = all_buckets[concat_ranges(bucket_starts, bucket_stops)].astype(
            np.intp
        )
        offsets = sizes_to_offsets(bucket_stops - bucket_starts)[
            sizes_to_offsets(stops - starts)
        ]
        sizes = np.diff(offsets)

        mean_embeddings = (
            sum_segments(model.embeddings.take(buckets, axis=1), offsets) / sizes
        )
        error = _softmax(model.output @ mean_embeddings)
        error[excerpts.language[batch], np.arange(len(batch))] -= 1
        error *= 1 - step / n_steps
        updates = (-_EMBEDDING_RATE * model.output.T @ error / sizes).astype(np.float32)
        model.output[:] -= _OUTPUT_RATE * error @ mean_embeddings.T
        for dimension, update in zip(model.embeddings, updates):
            np.add.at(dimension, buckets, np.repeat(update, sizes))


def _calibrate_model(
    model: LanguageModel, excerpts: _Excerpts, false_rejection_rate: float
) -> LanguageModel:
    """Return a copy of the model with its temperature and rejection threshold fitted on the held-out excerpts."""
    # Bound the threshold so that near-chance predictions are always rejected and confident ones never are.
    chance = 1 / len(model.languages)
    min_threshold = chance + (1 - chance) / 4
    logits = model.logits(excerpts.words)[:, excerpts.set_aside]
    label_ids = excerpts.language[excerpts.set_aside]
    is_correct = logits.argmax(axis=0) == label_ids
    if not is_correct.any():
        return replace(model, threshold=min_threshold)

    # Label smoothing with one uniform pseudo-example keeps the inverse temperature finite at 100% accuracy.
    targets = (
        (np.arange(len(logits))[:, None] == label_ids) * len(label_ids) + chance
    ) / (len(label_ids) + 1)

    def cross_entropy(logit_scale: float) -> float:
        return -(
            targets * np.log(_softmax(logit_scale * logits) + np.finfo(float).tiny)
        ).sum()

    logit_scale = min(np.geomspace(0.1, 10, 81), key=cross_entropy)
    scores = _softmax(logit_scale * logits).max(axis=0)
    threshold = np.clip(
        np.quantile(scores[is_correct], false_rejection_rate),
        min_threshold,
        _MAX_THRESHOLD,
    )
    return replace(model, output=logit_scale * model.output, threshold=float(threshold))
