import random
from collections import Counter

import numpy as np
from pytest import approx

from seqframe.llm.frames import scratch_tables
from seqframe.llm.quality_rules import apply_quality_rules, text_statistics
from seqframe.llm.robust_distance import (
    RobustCovarianceConfig,
    chi_square_quantile,
    fit_robust_covariance,
)
from seqframe.sources.tables import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashes,
    split_words,
)
from tests.samples import collect_rows

SCHEMA = "doc_id bigint, text string, lang string, source string"


def statistics_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n", "<é\r\n"], k=n))
        for n in range(90)
    ]
    docs = documents(spark, dict(enumerate([*EDGE_CASE_TEXTS, *texts])))
    for text, counts in collect_rows(docs.select("text", text_statistics("text"))):
        assert tuple(counts.values())[:5] == statistics_by_brute_force(text)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 5) == approx(20.515, abs=1e-3)


def test_estimates_are_robust_to_20_percent_outliers(spark, any_budget):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.5, 0], [1.5, 1, -0.3], [0, -0.3, 1]])
    clean = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    contaminated = np.vstack([clean[:3200], rng.normal([-9, 12, 3], 0.1, (800, 3))])
    groups = {"clean": clean, "spoilt": contaminated, "flat": np.ones((9, 3))}
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    points = create_small_dataframe(spark, rows, "group string, x array<double>")
    with scratch_tables(spark, "test") as save:
        estimates = fit_robust_covariance(
            points, RobustCovarianceConfig([0.01] * 3), save
        ).collect()
    actual = {
        row.group: (row.center, np.linalg.inv(np.reshape(row.precision, (3, 3))))
        for row in estimates
    }
    assert actual["clean"][1] == approx(covariance, abs=0.3)
    assert actual["spoilt"][0] == approx([1, 2, 3], abs=0.15)
    assert actual["spoilt"][1] / actual["spoilt"][1][1, 1] == approx(
        covariance, abs=0.3
    )
    assert actual["flat"][1] == approx(np.eye(3) / 10_000)
    for row in estimates:
        assert row.log_det == approx(np.linalg.slogdet(actual[row.group][1])[1])


def test_estimates_are_independent_of_partitioning(spark):
    def estimate(n_partitions):
        uniform_exprs = [
            f"pmod(xxhash64(id, {seed}), 1000000) / 1e6" for seed in (1, 2)
        ]
        points = spark.range(0, 60_000, 1, n_partitions).selectExpr(
            "'all' AS group",
            f"array(exp(3 * {uniform_exprs[0]}), {uniform_exprs[1]} - 0.5) AS x",
        )
        with scratch_tables(spark, "test") as save:
            row = fit_robust_covariance(
                points, RobustCovarianceConfig([0.01] * 2, max_steps=1), save
            ).first()
        return [row.n_rows, *row.center, *row.precision]

    assert estimate(1) == approx(estimate(7), rel=1e-8)


def test_outliers_are_detected_per_group(spark):
    def make_plain_text(seed):
        return generate_text(random.Random(seed), 80 + seed % 70)

    def make_markup_text(seed):
        return make_plain_text(seed).replace(" ", " <> ")

    rows = [(n, make_plain_text(n), "en", None) for n in range(200)]
    rows += [(n, make_markup_text(n), "en", "markup") for n in range(200, 240)]
    rows += [
        (300, make_markup_text(0), "en", None),
        (301, make_plain_text(1), "en", "markup"),
    ]
    rows += [
        (302, make_markup_text(2), None, "tiny"),
        *[(303, make_plain_text(3), None, "tiny")] * 2,
    ]
    rows += [
        (None, make_plain_text(4), "en", None),
        *((400, text, None, None) for text in EDGE_CASE_TEXTS),
    ]
    result = apply_quality_rules(
        with_clashes(create_small_dataframe(spark, rows, SCHEMA), "n_words", "kept")
    )
    rejected = collect_rows(
        result.filter("NOT kept").select("doc_id", "base_failed"), "doc_id"
    )
    assert rejected == [
        (300, False),
        (301, False),
        (302, False),
        *[(400, True)] * len(EDGE_CASE_TEXTS),
    ]
    assert result.count() == len(rows)


def test_base_rule_thresholds_when_corpus_is_too_small_for_covariance_estimate(spark):
    def make_text(n_words, n_repeated):
        return " ".join(
            ["r"] * n_repeated + [f"w{i}" for i in range(n_words - n_repeated)]
        )

    boundary_cases = [(9, 0), (10, 0), (30, 6), (29, 6)]
    rows = [
        (n, make_text(*counts), "en", "web") for n, counts in enumerate(boundary_cases)
    ]
    result = apply_quality_rules(create_small_dataframe(spark, rows, SCHEMA))
    assert collect_rows(result.select("doc_id", "kept", "distance"), "doc_id") == [
        (n, is_kept, None) for n, is_kept in enumerate([False, True, True, False])
    ]
