"""Test language identification on synthetic languages with different alphabets, and on the sample data."""

import numpy as np
import pytest

from demandflow.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
    hash_subwords,
)
from demandflow.llm.queries import document_languages
from tests.llm.support import (
    to_text_array,
    make_documents,
    make_random_text,
    with_extra_columns,
)
from tests.support import query_duckdb, make_df, collect_sorted_rows

ALPHABETS = {"first": "aeiklmnst", "second": "aeoklmprt", "third": "aéuklnrsv"}
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    languages = [*ALPHABETS] * 40 + ["first"] * 200
    rows = [
        (doc_id, make_random_text(60, doc_id, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    edge_cases = [
        (900, None, "first"),
        (901, "", "second"),
        (902, "no label", None),
        (None, "no id", "third"),
        rows[0],
    ]
    return fit_language_model(
        with_extra_columns(make_df(spark, SCHEMA, rows + edge_cases), "label", "turn")
    )


def test_subwords_are_padded_character_ngrams():
    words = ["a", "héllo", "hell"]
    buckets, offsets = hash_subwords(to_text_array(words))
    padded = [f" {word} " for word in words]
    ngrams = [
        [w[i : i + n] for i in range(len(w)) for n in range(1, 5) if i + n <= len(w)]
        for w in padded
    ]
    ngrams = [
        [ngram for ngram in word_ngrams if ngram != " "] for word_ngrams in ngrams
    ]
    assert np.diff(offsets).tolist() == list(map(len, ngrams))
    flat_ngrams = [ngram for word_ngrams in ngrams for ngram in word_ngrams]
    assert (
        len(set(flat_ngrams))
        == len(set(buckets))
        == len(set(zip(flat_ngrams, buckets)))
    )


def test_held_out_texts_are_identified(model):
    languages = [*ALPHABETS] * 50
    predictions = model.predict(
        to_text_array(
            [
                make_random_text(8, 1000 + seed, ALPHABETS[lang])
                for seed, lang in enumerate(languages)
            ]
        )
    )
    assert predictions.field("lang_pred").to_pylist() == languages and not any(
        predictions.field("rejected").to_pylist()
    )


def test_single_word_scores_are_calibrated(model):
    languages = [*ALPHABETS] * 1000
    predictions = model.predict(
        to_text_array(
            [
                make_random_text(1, 5000 + seed, ALPHABETS[lang])
                for seed, lang in enumerate(languages)
            ]
        )
    )
    is_correct = np.array(predictions.field("lang_pred").to_pylist()) == languages
    assert (
        is_correct.mean() < 0.99
        and abs(predictions.field("score").to_numpy().mean() - is_correct.mean()) < 0.03
    )


def test_handles_edge_case_texts_and_unknown_scripts(spark, model):
    long_text = (
        make_random_text(50, 1, ALPHABETS["first"])
        + " "
        + make_random_text(100_000, 2, ALPHABETS["third"])
    )
    texts = [
        None,
        "",
        "12 + 3 \u0301",
        make_random_text(40, 3, "абвгдежзик"),
        long_text,
        long_text,
        "kaso" * 50_000,
    ]
    documents = with_extra_columns(
        make_documents(spark, texts), "score", "rejected", "lang"
    )

    rows = identify_languages(documents, model).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in rows[:3]] == [
        ("und", 0, True)
    ] * 3
    assert rows[3].lang_pred in ALPHABETS and rows[3].rejected
    assert [row.lang_pred for row in rows[4:6]] == ["third"] * 2 and 0 < rows[
        6
    ].score <= 1
    identified_df = drop_unidentified(documents.where("doc_id < 6"), model)
    assert collect_sorted_rows(identified_df) == collect_sorted_rows(
        documents.where("doc_id IN (4, 5)")
    )
    assert identify_languages(documents.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], ("und", 0, True)),
        ([(1, "some words", "only")], ("only", 1, False)),
        ([(1, "1", "b"), (2, "2", "a")], ("a", 0.5, True)),
    ],
)
def test_handles_insufficient_training_data(spark, rows, expected):
    (prediction,) = (
        fit_language_model(make_df(spark, SCHEMA, rows))
        .predict(to_text_array(["word"]))
        .to_pylist()
    )
    assert tuple(prediction.values()) == expected


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    labels = query_duckdb(
        data_dir,
        "SELECT doc_id, lang FROM documents WHERE lang IS NOT NULL AND text IS NOT NULL",
    )
    held_out = (
        document_languages(spark, data_dir).toPandas().merge(labels).query("held_out")
    )
    assert (
        len(held_out) > 20
        and (held_out.lang_pred == held_out.lang).mean() > 0.97
        and held_out.rejected.mean() < 0.03
    )
