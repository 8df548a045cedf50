import random

import numpy as np
import pytest

from seqframe.llm import toxicity
from seqframe.llm.toxicity import train_chain
from seqframe.sources.tables import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_clashes,
)
from tests.samples import collect_rows

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def make_labelled_text(seed):
    """Return a text and its labels, using synthetic words for insults ("grob-") and threats ("zwack-")."""
    rng = random.Random(seed)
    is_insult = rng.random() < 0.15
    is_threat = rng.random() < 0.1
    toxic_words = [
        stem + generate_text(rng, 1, "u y ex")
        for stem in ["Grob"] * is_insult + ["zwack"] * is_threat
    ]
    text = " ".join([generate_text(rng, 20), *toxic_words, generate_text(rng, 20)])
    return text, (int(is_insult), int(is_threat), int(is_insult or is_threat))


@pytest.fixture(scope="module")
def fits():
    return []


@pytest.fixture(scope="module")
def chain(spark, fits):
    texts = [(n, make_labelled_text(n)[0]) for n in [*range(600), 7]] + [
        (None, "x"),
        (600, None),
    ]
    labels = [(n, *make_labelled_text(n)[1]) for n in [*range(590), 7]]
    labels += [
        (590, None, None, None),
        (600, 0, None, 0),
        (None, 1, 1, 1),
        (9999, 1, 1, 1),
    ]
    fit_logistic = toxicity.fit_logistic

    def spy_fit_logistic(*args):
        fits.append((*args, weights := fit_logistic(*args)))
        return weights

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "fit_logistic", spy_fit_logistic)
        docs = with_clashes(documents(spark, texts), "toxic", "targets", "fold")
        return train_chain(
            docs, create_small_dataframe(spark, labels, LABELS_SCHEMA), CATEGORIES
        )


def test_classifies_unseen_texts(spark, chain):
    test_set = {n: make_labelled_text(n) for n in range(1000, 1300)}
    scored = chain.score(
        documents(spark, {n: text for n, (text, _) in test_set.items()})
    )
    predictions = collect_rows(scored.select("doc_id", "probabilities.*"))
    assert (
        np.mean(
            [
                tuple(p >= 0.5 for p in probs) == test_set[n][1]
                for n, *probs in predictions
            ]
        )
        > 0.98
    )


def test_later_classifiers_train_on_out_of_fold_probabilities(chain, fits):
    first_classifier_folds = fits[:3]
    second_inputs = fits[7][0]
    out_of_fold_probs = second_inputs.values[
        second_inputs.columns == second_inputs.n_columns - 2
    ]
    assert np.all(
        sum(~train_mask for _, _, train_mask, _ in first_classifier_folds) == 1
    )
    for inputs, _, train_mask, weights in first_classifier_folds:
        expected = toxicity.sigmoid(inputs.dot(weights))
        np.testing.assert_allclose(
            out_of_fold_probs[~train_mask], expected[~train_mask]
        )
    *_, insult_weight, threat_weight, _ = chain.links[-1].weights
    assert insult_weight > 0 and threat_weight > 0


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(spark, chain):
    long_text = generate_text(random.Random(0), 200_000) + " grobu."
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, ""), (99, long_text)]
    )
    scored = chain.score(with_clashes(docs, "probabilities"))
    assert scored.count() == len(EDGE_CASE_TEXTS) + 3 and preserves_conflicting_columns(
        scored
    )
    assert collect_rows(
        scored.filter("probabilities.toxic >= 0.5").select("doc_id")
    ) == [(99,)]


def test_detects_rare_words_in_large_toxic_vocabulary(spark):
    # Each synthetic toxic word yields six features: the word itself and five stems.
    toxic_words = [f"{n:03}grobian" for n in range(120)]
    texts = [*toxic_words[:100] * 12, *toxic_words[100:] * 8, *["kalo mine"] * 8000]
    labels = [(n, int("grobian" in text)) for n, text in enumerate(texts)]
    docs = documents(spark, [*enumerate(texts)])
    chain = train_chain(
        docs,
        create_small_dataframe(spark, labels, "doc_id bigint, toxic int"),
        ["toxic"],
    )
    scored = chain.score(documents(spark, [*enumerate([*toxic_words, "kalo mine"])]))
    assert (
        sorted(
            row.text for row in scored.filter("probabilities.toxic >= 0.5").collect()
        )
        == toxic_words
    )


def test_predicts_non_toxic_when_trained_without_labels(spark):
    docs = documents(spark, {1: "some text"})
    scored = train_chain(
        docs, create_small_dataframe(spark, [], LABELS_SCHEMA), CATEGORIES
    ).score(docs)
    assert max(scored.first().probabilities) < 0.5
