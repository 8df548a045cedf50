import math
import random
from collections import Counter

import numpy as np
import pytest
import regex
from pytest import approx

from seqframe.llm import language
from seqframe.llm.language import train_language_model
from seqframe.sources.tables import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_clashes,
)
from tests.samples import collect_rows

# Synthetic languages.
SYLLABLES = {"ka": "ka lo mi ne su", "vr": "vra sch lö mi ät", "ру": "ма ро ти ну"}
TRAINING_ROWS = [
    (generate_text(random.Random(n), 40 + 9 * len(syllables), syllables), lang)
    for n in range(10)
    for lang, syllables in SYLLABLES.items()
]


def train_model(spark, rows, **options):
    labelled_df = with_clashes(
        create_small_dataframe(spark, rows, "text string, lang string"), "word", "n"
    )
    return train_language_model(labelled_df, **options)


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def identify_by_brute_force(texts):
    counts = {(lang, order): Counter() for lang in SYLLABLES for order in range(6)}
    for (lang, order), counter in counts.items():
        corpus = " ".join(text for text, label in TRAINING_ROWS if label == lang)
        for word in regex.findall(r"\p{L}+", corpus):
            counter.update(features(word, order))

    def score_word(word):
        for order in (0, 5, 4, 3, 2, 1):
            lang_counts = [counts[lang, order] for lang in SYLLABLES]
            if known_features := [
                f for f in features(word, order) if any(c[f] for c in lang_counts)
            ]:
                return [
                    np.mean(
                        [math.log(c[f] / c.total() or 1e-7) for f in known_features]
                    )
                    for c in lang_counts
                ]
        return [0] * len(SYLLABLES)

    for text in texts:
        scores = np.array(
            [score_word(word) for word in regex.findall(r"\p{L}+", text.lower())]
        )
        odds = np.exp((scores.sum(0) - scores.sum(0).max()) / math.sqrt(len(scores)))
        yield list(SYLLABLES)[odds.argmax()], approx(1 / odds.sum(), rel=1e-5)


@pytest.fixture(scope="module")
def model(spark):
    return train_model(
        spark, [*TRAINING_ROWS, (None, "ka"), ("123", "digits"), ("unlabelled", None)]
    )


def test_scores_match_brute_force(spark, model):
    texts = [
        "mi",
        "MI vra ka",
        "kalokalokalo",
        "xxlöxx ma",
        "zzzöz",
        "РОТИ7mi",
        "mimimimimimi q",
    ]
    actual = collect_rows(
        model.identify(documents(spark, dict(enumerate(texts)))), "doc_id"
    )
    assert [tuple(row[2].values()) for row in actual] == list(
        identify_by_brute_force(texts)
    )


def test_size_limited_model_identifies_unseen_texts(spark):
    small_model = train_model(spark, TRAINING_ROWS, max_entries=300)
    langs = list(SYLLABLES) * 20
    texts = {
        n: generate_text(random.Random(100 + n), 8, SYLLABLES[lang])
        for n, lang in enumerate(langs)
    }
    actual = collect_rows(small_model.identify(documents(spark, texts)), "doc_id")
    assert len(small_model.gains) <= 300 and [row[2]["code"] for row in actual] == langs


@pytest.mark.parametrize("options", [{"max_entries": 0}, {"min_share": 0.02}])
def test_scores_are_independent_of_in_memory_model_size(spark, options):
    texts = [
        "mi mi",
        "MI vra ka",
        "kalokalokalo",
        "xxlöxx ma",
        "zzzöz",
        "РОТИ7mi",
        "mimi q",
    ] * 300
    model = train_model(spark, TRAINING_ROWS, **options)
    actual = collect_rows(
        model.identify(documents(spark, dict(enumerate(texts)))), "doc_id"
    )
    assert [tuple(row[2].values()) for row in actual] == [
        *identify_by_brute_force(texts[:7])
    ] * 300


def test_rare_word_in_large_corpus_is_attributed_to_its_language(spark):
    rows = [
        *[("kal " * 100_000, "large")] * 120,
        ("vrasch", "large"),
        ("vraschen", "small"),
    ]
    result = train_model(spark, rows).identify(
        documents(spark, {1: "vrasch"}).select("text")
    )
    assert result.first().language.code == "large"


def test_handles_edge_case_texts_unknown_scripts_and_conflicting_columns(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 😀!", "中文"]),
        (None, "ka"),
        (None, "ka"),
    ]
    result = model.identify(with_clashes(documents(spark, rows), "language"))
    actual = [
        row[1:] for row in collect_rows(result.select("doc_id", "language.*"), "doc_id")
    ]
    assert [n for n, prediction in enumerate(actual) if prediction == ("und", 0)] == [
        0,
        1,
        2,
        6,
    ]
    assert actual[7] == (model.languages[0], approx(1 / 3)) and len(actual) == len(rows)
    assert preserves_conflicting_columns(result)


def test_language_is_undetermined_without_training_data(spark):
    assert train_model(spark, []).identify(
        documents(spark, {1: "ka"})
    ).first().language == ("und", 0)


def test_word_scores_are_materialised_before_document_aggregation(
    spark, model, monkeypatch
):
    original_save_result = language.save_result
    input_files = []

    def save_result_spy(rows, *args, **options):
        input_files.extend(rows.inputFiles())
        return original_save_result(rows, *args, **options)

    monkeypatch.setattr(language, "save_result", save_result_spy)
    model.identify(documents(spark, {1: "kalokalokalo"}))
    assert input_files and not set(input_files) & set(model.table.inputFiles())
