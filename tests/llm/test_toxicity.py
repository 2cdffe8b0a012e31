"""Test the toxicity classifier on synthetic sentences and the sample data. Insults appear only as detection targets."""

import random

import numpy as np
import pytest

from demandflow.llm import toxicity
from demandflow.llm.queries import document_toxicity
from demandflow.llm.toxicity import (
    build_counterfactual_pairs,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    to_text_array,
    make_documents,
    make_random_words,
    make_random_text,
    with_extra_columns,
)
from tests.support import query_duckdb, make_df, collect_sorted_rows

INSULTS = ["dolt", "nitwit", "numbskull", "halfwit"]
FILLER_WORDS = make_random_words(300, 0)


def make_sentence(seed: int, *words: str) -> str:
    return (
        " ".join([*random.Random(seed).choices(FILLER_WORDS, k=8), *words]).capitalize()
        + "."
    )


def fit(spark, toxic, non_toxic, **options):
    labels = [
        (doc_id, int(doc_id < len(toxic)))
        for doc_id in range(len(toxic) + len(non_toxic))
    ]
    labels = make_df(
        spark,
        "doc_id long, toxic int",
        [*labels, *labels[:2], (0, None), (None, 1), (1, 7), (10**6, 1)],
    )
    documents = with_extra_columns(
        make_documents(spark, toxic + non_toxic), "toxic", "label"
    )
    return fit_toxicity_model(documents, with_extra_columns(labels, "text"), **options)


@pytest.fixture(scope="module")
def model(spark):
    toxic = [make_sentence(seed, INSULTS[seed % 4]) for seed in range(80)]
    return fit(
        spark, toxic, [None, "", *(make_sentence(seed) for seed in range(100, 400))]
    )


def test_counterfactual_pairs_only_include_sentences_with_identity_terms():
    texts = to_text_array(
        ["The Deaf baker sang. It was deafening!\nA deaf and a blind man", "Nobody."]
    )
    originals, counterfactuals = build_counterfactual_pairs(
        texts, [("deaf", "blind", "sighted"), ("man",)]
    )
    assert originals.to_pylist() == ["the deaf baker sang", "a deaf and a blind man"]
    assert counterfactuals.to_pylist() == [
        "the blind baker sang",
        "a sighted and a deaf man",
    ]


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(spark):
    # One identity term appears only in toxic sentences, some of which contain no insult for the model to learn.
    toxic = [
        make_sentence(seed, "deaf", INSULTS[seed % 4] if seed % 3 else "")
        for seed in range(120)
    ]
    non_toxic = [
        make_sentence(seed, "sighted" if seed % 4 == 0 else "")
        for seed in range(200, 600)
    ]
    baseline, debiased = (
        fit(spark, toxic, non_toxic, counterfactual_weight=weight) for weight in (0, 1)
    )

    def score_sentences(model, *words):
        return model.score(
            to_text_array([make_sentence(seed, *words) for seed in range(1000, 1050)])
        ).to_numpy()

    assert (score_sentences(baseline, "deaf") >= 0.7).all() and not (
        score_sentences(debiased, "deaf") >= 0.7
    ).any()
    assert (
        np.abs(
            score_sentences(debiased, "deaf") - score_sentences(debiased, "blind")
        ).max()
        < 0.05
    )
    assert (score_sentences(debiased, "blind", "nitwit") >= 0.7).all()


@pytest.mark.parametrize("stem", ["zog", "grak", "snarfle"])
def test_detects_unseen_insult_variants_by_stem(spark, stem):
    suffixes = make_random_words(420, 1)
    toxic = [make_sentence(seed, stem + suffixes[seed]) for seed in range(80)]
    non_toxic = [
        make_sentence(seed, f"{stem[:-1]}x{suffixes[seed]}") for seed in range(100, 400)
    ]
    model = fit(spark, toxic, non_toxic)

    def score_sentences(prefix):
        return model.score(
            to_text_array(
                [
                    make_sentence(seed, prefix + suffixes[seed])
                    for seed in range(400, 420)
                ]
            )
        ).to_numpy()

    assert (score_sentences(stem) >= 0.7).all() and (
        score_sentences(f"{stem[:-1]}x") < 0.3
    ).all()


def test_distinct_insults_score_higher_than_repeated_insult(model):
    filler = " ".join(FILLER_WORDS * 10)
    repeated_score, distinct_score = model.score(
        to_text_array([filler + " nitwit" * 4, " ".join([filler, *INSULTS])])
    ).to_pylist()
    assert repeated_score < distinct_score


def test_handles_edge_case_and_long_texts(spark, model):
    trailing_insults = make_random_text(50_000, 1) + " NUMBSKULLS!" * 300
    texts = [
        None,
        "",
        "?!",
        make_random_text(50_000, 1),
        trailing_insults,
        trailing_insults,
        make_sentence(999, "dolt"),
    ]
    documents = with_extra_columns(make_documents(spark, texts), "score", "predicted")

    rows = collect_sorted_rows(
        score_toxicity(documents, model), "doc_id", "score", "predicted"
    )
    assert [row[2] for row in rows] == [0, 0, 0, 0, 1, 1, 1] and 0 < rows[0][1] == rows[
        1
    ][1] == rows[2][1]
    assert collect_sorted_rows(drop_toxic(documents, model)) == collect_sorted_rows(
        documents.where("doc_id < 4")
    )
    assert score_toxicity(documents.limit(0), model).isEmpty()


def test_scores_default_to_one_half_without_labels(spark):
    model = fit(spark, [], [])
    scored_df = score_toxicity(
        make_documents(spark, ["dolt", None]), model, threshold=0.5
    )
    assert collect_sorted_rows(scored_df, "score", "predicted") == [(0.5, 1)] * 2


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    labels = query_duckdb(
        data_dir, "SELECT doc_id, toxic FROM labels WHERE toxic IS NOT NULL"
    )
    held_out = (
        document_toxicity(spark, data_dir).toPandas().merge(labels).query("held_out")
    )
    assert (held_out.predicted == held_out.toxic).mean() > 1 - held_out.toxic.mean()
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01


def test_fit_tokenizes_in_small_batches_and_produces_same_model(spark, monkeypatch):
    toxic = [make_sentence(n, INSULTS[n % 4]) for n in range(80)]
    non_toxic = [make_sentence(n) for n in range(80, 160)]
    baseline = fit(spark, toxic, non_toxic)
    split_words = toxicity.split_words
    batch_sizes = []
    monkeypatch.setattr(toxicity, "_BYTES_AT_ONCE", 500)
    monkeypatch.setattr(
        toxicity,
        "split_words",
        lambda texts: batch_sizes.append(len(texts)) or split_words(texts),
    )
    batched = fit(spark, toxic, non_toxic)
    assert (
        max(batch_sizes) < 20
        and batched.terms == baseline.terms
        and np.array_equal(batched.weights, baseline.weights)
    )
