"""Test the positive-unlabeled (PU) quality classifier. The low-quality texts are synthetic."""

import numpy as np
import pytest

from coinmill.llm.jobs import predict_quality
from coinmill.llm.quality import SIGNALS, compute_text_signals, train_quality_model
from coinmill.runtime import materialize
from tests.llm.corpora import documents, edge_case_docs, generate_prose
from tests.support import read_input_rows, to_records, values


def generate_low_quality_text(seed: int) -> str:
    words = generate_prose(seed, 60).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 60)][
        seed % 3
    ]


def test_predicts_held_out_labels(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_input_rows(large_sample_dir, "labels")
    }
    rows = to_records(predict_quality(spark, large_sample_dir).filter("held_out"))
    for label in (0, 1):
        predicted = [
            row["predicted"] for row in rows if labels.get(row["doc_id"]) == label
        ]
        assert np.mean(np.equal(predicted, label)) > 0.95


@pytest.mark.parametrize("good_in_ten", [3, 8])
def test_estimates_class_prior_and_averages_groups(spark, good_in_ten):
    is_good = [n % 10 < good_in_ten for n in range(3000)]
    docs = [
        (n, generate_prose(n, 30 + n % 90) if good else generate_low_quality_text(n))
        for n, good in enumerate(is_good)
    ]
    signals = materialize(compute_text_signals(documents(spark, docs)))
    trusted = documents(spark, [doc for doc in docs[:1500] if is_good[doc[0]]])
    model = train_quality_model(signals, trusted, max_trusted=400, group_rows=1000)
    assert model.prior == pytest.approx(good_in_ten / 10, abs=0.05)
    assert (
        np.mean((np.array(values(model.score(signals), "score")) >= 0.7) == is_good)
        > 0.96
    )


def test_signals_are_square_roots_of_per_document_ratios(spark):
    texts = [(1, "b"), (2, "B b b b #\n"), (3, None)]
    _, text_signals, null_text_signals = to_records(
        compute_text_signals(documents(spark, texts, 1).sort("doc_id"))
    )
    ratios = {
        name: round(text_signals[name] ** 2, 3)
        for name in SIGNALS
        if text_signals[name]
    }
    assert ratios == {
        "capitals": 0.1,
        "line_breaks": 0.1,
        "symbols": 0.1,
        "stutters": 0.6,
        "repeated_words": 0.6,
        "repeated_trigrams": 0.333,
        "brevity": 0.167,
    }
    assert {name for name in SIGNALS if null_text_signals[name]} == {"brevity"}


def test_all_edge_cases_get_valid_scores(spark):
    docs = documents(spark, edge_case_docs())
    signals = materialize(compute_text_signals(docs))
    scores = values(train_quality_model(signals, trusted=docs).score(signals), "score")
    assert len(scores) == len(edge_case_docs())
    assert all(0 <= score <= 1 for score in scores)


def test_score_defaults_to_half_without_positive_examples(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "text")])
    model = train_quality_model(compute_text_signals(empty_df), trusted=single_doc_df)
    assert model.score(compute_text_signals(empty_df)).isEmpty()
    assert values(model.score(compute_text_signals(single_doc_df)), "score") == [0.5]
