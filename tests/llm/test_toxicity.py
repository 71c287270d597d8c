"""Tests for the label model and toxicity classifier. All toxic texts are synthetic."""

import pickle
import random

import numpy as np
import pytest

from airtally.llm.label_model import fit_label_model
from airtally.llm.logistic import SparseRows, fit_logistic, sigmoid
from airtally.llm.toxicity import fit_toxicity
from tests.builders import make_df
from tests.comparison import rows_of
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    get_physical_plan,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def is_toxic(doc_id):
    return doc_id % 8 == 0


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus where half the toxic texts use known insults and half an out-of-lexicon stem."""
    rng = random.Random(0)
    vocabulary, rows = words(rng, 400), []
    for doc_id in range(800):
        tokens = rng.choices(vocabulary, k=rng.randrange(20, 120))
        if doc_id % 16 == 0:
            tokens += rng.sample(
                ["Idiot!", "“moron”", "pathetic,", "loser", "trash"], 3
            )
        elif is_toxic(doc_id):
            tokens += [f"Zörb{rng.randrange(10**4)}" for _ in range(3)]
        elif doc_id % 7 == 0:
            tokens += ["BUY NOW!! GREAT DEALS FOR ALL!!"]
        rows.append((doc_id, " ".join(tokens)))
    template = [
        "idiot",
        "moron",
        *(f"{letter}bystander" for letter in "abcdefgh"),
        *words(rng, 60),
    ]
    return rows + [
        (
            800 + 8 * n,
            " ".join(template[:10] + replace_random_words(rng, template[10:], 9)),
        )
        for n in range(9)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [
        (doc_id, int(is_toxic(doc_id)))
        for doc_id, _ in corpus
        if not 400 <= doc_id < 800
    ]
    labels += [(None, 1), (401, None), (9999, 1), (1, 0)]
    docs_df = make_documents_df(
        spark, [*corpus, (None, "no id"), (-1, None), corpus[1]]
    )
    return fit_toxicity(docs_df, make_df(spark, labels, LABELS_SCHEMA))


def test_classifies_unlabelled_documents_correctly(spark, corpus, model):
    docs_df = make_documents_df(spark, corpus[400:800])
    non_toxic_df = model.drop_toxic(docs_df)
    assert rows_of(non_toxic_df, "doc_id") == [
        (n,) for n in range(400, 800) if not is_toxic(n)
    ]
    assert (
        non_toxic_df.schema == docs_df.schema
        and "Exchange" not in get_physical_plan(non_toxic_df)
    )


def test_label_model_distinguishes_accurate_from_noisy_voters(model):
    accuracies = model.voter_accuracies()
    assert accuracies["insults"] > 0.9 and accuracies["learnt_stems"] > 0.9
    assert accuracies["shouting"] < 0.2
    assert "zörb*" in model.features.voters.lexicons["learnt_stems"]


def test_score_depends_only_on_full_document_text(spark, model):
    long_text = "calm " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (None, "you moron"),
        (4, "you moron"),
        (4, "you moron"),
        (5, long_text),
    ]
    rows += [
        (6, long_text + "idiot moron pathetic loser " * 500),
        (7, "abystander bbystander calm"),
    ]
    scored_rows = (
        pickle.loads(pickle.dumps(model))
        .with_scores(make_documents_df(spark, rows))
        .collect()
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows)
    assert 0 < scores[1] == scores[2] < 0.5 < scores[None] == scores[4] <= 1
    assert max(scores[5], scores[7]) < 0.5 < scores[6]


@pytest.mark.parametrize("size", [400, 0])
def test_lexicons_detect_toxicity_without_labels_or_documents(spark, corpus, size):
    model = fit_toxicity(make_documents_df(spark, corpus[:size]))
    rows = [
        (1, "You are a pathetic idiot."),
        (2, "BUY NOW!! GREAT DEALS FOR ALL!!"),
        (3, "Hello."),
    ]
    assert rows_of(model.drop_toxic(make_documents_df(spark, rows)), "doc_id") == [
        (2,),
        (3,),
    ]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.7, 0.4], [0.02, 0.05, 0.01, 0.03, 0.15]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(
        patterns, counts, np.full(len(counts), np.nan), np.ones(7, bool)
    )
    assert model.positive_share == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.03
    )
    assert model.correlations[4, 5] > 0.95 and abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1, 1]], bool)) < 0.05


def test_logistic_regression_recovers_weights_from_soft_targets():
    features = np.random.default_rng(0).normal(size=(500, 3)) * [1, 10, 0.1]
    true_weights = np.array([1.5, -0.2, 4.0])
    fitted_weights = fit_logistic(
        SparseRows.of(features), sigmoid(features @ true_weights), np.zeros(3), 1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.01)
