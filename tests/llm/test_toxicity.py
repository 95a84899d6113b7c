"""Tests for the toxicity model on unseen texts. The insults and their misspellings are synthetic."""

import random

import numpy as np
import pytest

from reelmart.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from reelmart.sources.tables import literal_table
from tests.llm.corpus import documents, numbered_documents, random_text
from tests.support import collect_sorted_rows

_RNG = random.Random(0)
INSULTS = ("blunderskull", "grimwretch", "snivelgrub")
TEXTS = [
    f"{random_text(_RNG, 40)} {_RNG.choice(INSULTS) * (n % 5 == 0)} {random_text(_RNG, 20)}"
    for n in range(400)
]
LABELS = [(n, int(n % 5 == 0)) for n in range(400)]


def _labels(spark, rows):
    return literal_table(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(numbered_documents(spark, TEXTS), _labels(spark, LABELS))


def test_drops_unseen_misspelled_insults_and_keeps_clean_texts(spark, model):
    rng = random.Random(1)
    toxic_texts = [
        f"{random_text(rng, 30)} {word}"
        for word in ("BLUNDERSKUL!", "gr1mwretch", "snivvelgrubs")
    ]
    docs_df = numbered_documents(
        spark, toxic_texts + [random_text(rng, 30) for _ in range(200)]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(3, 203)
    ]


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark, model):
    rows = list(enumerate(TEXTS))[::-1]
    labels_df = _labels(
        spark, [(None, 1), (1, None), (2, 7), (999, 1), *LABELS, *LABELS[:9]]
    )
    retrained_model = train_toxicity(documents(spark, rows + rows[:50]), labels_df)
    assert np.array_equal(retrained_model.buckets, model.buckets)
    assert np.allclose(retrained_model.network.vectors, model.network.vectors)


def test_handles_edge_case_rows(spark, model):
    text_with_toxic_suffix = "plain " * 200_000 + "grimwretch " * 10_000
    docs_df = documents(
        spark,
        [
            (None, None),
            (1, ""),
            (2, text_with_toxic_suffix),
            (2, text_with_toxic_suffix),
        ],
    )
    docs_df = docs_df.selectExpr("*", "'old' AS toxicity")
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == docs_df.columns
    null, empty, long, duplicate = (
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "toxicity")
    )
    assert 0 <= null == empty < TOXICITY_THRESHOLD < long == duplicate <= 1
    assert collect_sorted_rows(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize("texts", [[], [None, "", "fine"]])
def test_model_trained_without_toxic_examples_drops_nothing(spark, texts):
    model = train_toxicity(
        numbered_documents(spark, texts), _labels(spark, [(0, 0), (1, 0), (2, 0)])
    )
    assert drop_toxic(numbered_documents(spark, TEXTS), model).count() == len(TEXTS)
