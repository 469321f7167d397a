"""Tests for the quality and toxicity classifiers: training, held-out accuracy and edge cases."""

import random
import shutil
import zlib
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from feedworks.llm import text_cnn
from feedworks.llm.additive_model import BoostingConfig, fit_additive_model
from feedworks.llm.quality import FEATURES, fit_quality, score_quality, text_features
from feedworks.llm.text_cnn import CnnConfig, TextCnn, train_cnn
from feedworks.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic_documents,
    fit_toxicity,
    score_toxicity,
)
from feedworks.llm.training import sample_labelled_documents
from feedworks.runtime import create_local_df
from tests.comparing import assert_rows_equal, get_physical_plan, records
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
)

SMALL_CNN_CONFIG = CnnConfig(buckets=1 << 15)
# A made-up word serves as a placeholder for abusive language.
TOXIC_WORD = "grumbleworth"


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [
        f"{generate_text(n, 30)} {TOXIC_WORD * (n % 4 == 0)} {generate_text(-n, 30)}"
        for n in range(600)
    ]
    docs = create_documents_df(spark, enumerate(texts)).withColumn(
        "lang", expr("if(doc_id < 9, 'a', 'b')")
    )
    return fit_toxicity(
        docs,
        create_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(600)]),
        SMALL_CNN_CONFIG,
    )


def test_sampling_respects_limits_and_ignores_invalid_labels(spark):
    docs = create_documents_df(
        spark, [(n, "x" * 10) for n in [*range(100), 0, None]] + [(100, "y" * 999)]
    )
    labels = create_labels_df(
        spark, [(n, 0) for n in range(3, 101)] + [(0, 0), (0, 1), (1, None), (2, 7)]
    )
    full_sample_df = sample_labelled_documents(docs, labels, max_rows=500).select(
        "doc_id", "label"
    )
    assert_rows_equal(full_sample_df, [(0, 1), *((n, 0) for n in range(3, 101))])
    assert sample_labelled_documents(docs, labels, max_rows=20).count() == 20
    assert (
        sample_labelled_documents(docs, labels, max_rows=500, max_bytes=305).count()
        == 30
    )


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def accuracy(model) -> float:
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    pairwise_model = fit_additive_model(
        features[:3000], labels[:3000], BoostingConfig(pairs=1)
    )
    assert (
        pairwise_model.terms[-1].features == (1, 3) and accuracy(pairwise_model) > 0.95
    )
    assert (
        accuracy(
            fit_additive_model(features[:3000], labels[:3000], BoostingConfig(pairs=0))
        )
        < 0.6
    )


def test_additive_model_recovers_feature_shape_function():
    rng = np.random.default_rng(1)
    features = np.column_stack([rng.uniform(-1, 1, 20_000), np.zeros(20_000)])
    true_probabilities = np.where(np.abs(features[:, 0]) < 0.5, 0.9, 0.2)
    model = fit_additive_model(
        features, (rng.random(20_000) < true_probabilities).astype(int)
    )
    assert np.abs(model.probabilities(features) - true_probabilities).mean() < 0.03


def test_text_features_are_independent_of_batch():
    texts = ["", "Ab ab ab 12.\n$ $\n$ $", LONG_TEXT, "…"]
    batch_features = text_features(texts)
    assert np.isfinite(batch_features).all()
    assert (
        batch_features == np.concatenate([text_features([text]) for text in texts])
    ).all()
    expected = {
        "symbol_share": 0.2,
        "top_word_share": 0.75,
        "distinct_line_share": 2 / 3,
    }
    assert {
        name: batch_features[1, FEATURES.index(name)] for name in expected
    } == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    config = CnnConfig(buckets=40, filters_per_width=1)
    weight_shapes = [(40, 4), (3, 3, 12), 3, 3, 1]
    network = TextCnn(
        config, *(weights := [rng.normal(0, 0.4, shape) for shape in weight_shapes])
    )
    encoded = config.encode([generate_text(1, 9), generate_text(2, 1), ""])
    labels = np.array([1, 0, 0])

    def loss() -> float:
        return np.mean(np.logaddexp(0, network.logits(encoded) * (1 - 2 * labels)))

    row_indices, row_grads, *dense_grads = text_cnn.compute_gradients(
        network, encoded, labels
    )
    embedding_grad = np.zeros((40, 4))
    embedding_grad[row_indices] = row_grads
    for values, gradient in zip(weights, [embedding_grad, *dense_grads]):
        step = rng.normal(0, 1e-3, values.shape)
        initial_loss = loss()
        values += step
        assert loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=0.05, abs=2e-6
        )
        values -= step


def test_wide_filters_learn_word_order():
    rng = random.Random(0)
    labels = np.array([rng.randrange(2) for _ in range(900)])
    phrases = ["lost get", "get lost"]
    texts = [
        f"a b {phrases[label]} {generate_text(n % 9, 5)}"
        for n, label in enumerate(labels)
    ]
    encoded = SMALL_CNN_CONFIG.encode(texts)

    def accuracy(config: CnnConfig) -> float:
        network = train_cnn(encoded[:700], labels[:700], config)
        return np.mean((network.logits(encoded[700:]) > 0) == labels[700:])

    assert (
        accuracy(SMALL_CNN_CONFIG) > 0.95
        and accuracy(replace(SMALL_CNN_CONFIG, widths=(1,))) < 0.65
    )


def test_calibration_adjusts_thresholds_minimally_and_requires_enough_examples(spark):
    scores = {
        "clear": (0.205, 0.805),
        "shy": (0.205, 0.305),
        "eager": (0.705, 0.805),
        None: (0, 1),
    }
    examples = [
        (lang, *pair) for lang in scores for pair in enumerate(scores[lang])
    ] * 10
    examples += [("rare", 0, 0.1), ("rare", 1, 0.2)] * 9
    scored_df = create_local_df(spark, examples, "lang string, label int, score double")
    assert calibrate_thresholds(scored_df) == {"clear": 0.5, "shy": 0.3, "eager": 0.71}


def test_detects_toxic_word_at_end_of_long_text_using_language_threshold(
    spark, toxicity
):
    assert set(toxicity.thresholds) == {"b"}
    rows = [
        (1, f"{LONG_TEXT} {TOXIC_WORD}", "b"),
        (2, TOXIC_WORD.upper(), None),
        (3, TOXIC_WORD, "lenient"),
    ]
    docs = create_local_df(
        spark, [*rows, (4, LONG_TEXT, "b")], "doc_id long, text string, lang string"
    )
    filtered_df = drop_toxic_documents(
        docs, replace(toxicity, thresholds=toxicity.thresholds | {"lenient": 1.1})
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(3,), (4,)])
    assert "Exchange" not in get_physical_plan(filtered_df)


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_fit_and_score_handle_edge_case_rows_and_empty_input(
    spark, odd_docs, no_docs, fit, score
):
    labels = create_labels_df(
        spark, [(doc_id, int(doc_id == 6)) for doc_id, _ in EDGE_CASE_ROWS]
    )
    scored_rows = records(score(odd_docs, fit(odd_docs, labels)))
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row["score"] <= 1 and row["label"] == "mine" for row in scored_rows)
    text_score_pairs = {(row["text"] or "", row["score"]) for row in scored_rows}
    assert len(text_score_pairs) == len(dict(text_score_pairs))

    untrained_model = fit(no_docs, labels)
    assert score(no_docs, untrained_model).isEmpty()
    assert len({row["score"] for row in records(score(odd_docs, untrained_model))}) == 1


def test_keeps_all_rows_when_trained_without_toxic_examples(spark, odd_docs):
    for labels in ([], [(6, 0)]):
        model = fit_toxicity(
            odd_docs, create_labels_df(spark, labels), SMALL_CNN_CONFIG
        )
        assert_rows_equal(
            drop_toxic_documents(odd_docs, model), map(tuple, odd_docs.collect())
        )
