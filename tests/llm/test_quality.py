from __future__ import annotations

import random

import numpy as np
import pytest

from strainwise.llm import queries
from strainwise.llm.quality import LabelModel, fit_quality_model
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    read_document_texts,
    random_text,
    split_on_whitespace,
)


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    train_rows = [row for row in read_document_texts(medium_dir) if row[0] % 2 == 0]
    return fit_quality_model(
        documents(spark, [*train_rows, *EDGE_CASE_ROWS]), training_docs=400
    )


def retention_rates(predictions: list, data_dir: str) -> tuple[float, float]:
    """Return the fractions of human-labelled junk and clean documents that are retained."""
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    junk, clean = (
        [row.keep for row in predictions if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    return np.mean(junk), np.mean(clean)


def test_em_recovers_the_accuracies_of_simulated_labellers():
    rng = np.random.default_rng(11)
    clean_accuracy = np.array([0.98, 0.9, 0.8, 0.95, 0.5])
    junk_accuracy = np.array([0.6, 0.9, 0.7, 0.85, 0.5])
    is_clean = rng.random((200_000, 1)) < 0.75
    is_correct = rng.random((200_000, 5)) < np.where(
        is_clean, clean_accuracy, junk_accuracy
    )
    votes = np.where(is_correct == is_clean, 1, -1) * (rng.random((200_000, 5)) < 0.7)
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.clean_share == pytest.approx(0.75, abs=0.01)
    assert label_model.accuracy_on_clean == pytest.approx(clean_accuracy, abs=0.015)
    assert label_model.accuracy_on_junk == pytest.approx(junk_accuracy, abs=0.015)


def test_held_out_predictions_match_human_labels(spark, model, medium_dir):
    held_out_rows = [row for row in read_document_texts(medium_dir) if row[0] % 2 == 1]
    junk_rate, clean_rate = retention_rates(
        model.score(documents(spark, held_out_rows)).collect(), medium_dir
    )
    assert junk_rate <= 0.05 and clean_rate >= 0.99


def test_filter_scores_full_text_and_drops_blank_documents(spark, model, medium_dir):
    clean_text = max(
        (text for _, text in read_document_texts(medium_dir)[:20]),
        key=lambda t: t.count(". "),
    )
    # Synthetic spam appended to a clean prefix.
    spam_row = (1, clean_text + " BUY!! NOW!!" * 200_000)
    docs = documents(spark, [(0, clean_text), spam_row, *EDGE_CASE_ROWS])
    filtered_df = model.filter(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected = [
        (0, clean_text),
        *(row for row in EDGE_CASE_ROWS if split_on_whitespace(row[1])),
    ]
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(expected)


@pytest.mark.parametrize("n_docs", [0, 1, 200])
def test_filter_retains_all_documents_in_clean_corpus(spark, n_docs):
    rng = random.Random(12)
    docs = documents(
        spark, [(n, random_text(rng, rng.choice([3, 30, 300]))) for n in range(n_docs)]
    )
    assert fit_quality_model(docs, n_features=256).filter(docs).count() == n_docs


def test_query_on_a_small_corpus(spark, small_dir):
    predictions = queries.quality_scores(spark, small_dir).collect()
    junk_rate, clean_rate = retention_rates(predictions, small_dir)
    assert (
        len(predictions) == len(read_document_texts(small_dir))
        and junk_rate <= 0.1
        and clean_rate == 1
    )
