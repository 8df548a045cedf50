import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seqframe.functions import text
from seqframe.operators.tokens import (
    deduplicate_texts,
    split_files_into_lines,
    tokenize,
)
from seqframe.sources.tables import create_small_dataframe
from tests import brute_force, samples
from tests.samples import collect_rows

ALPHABET = "aZ_9 .'\téİ🍁\N{NO-BREAK SPACE}\N{LINE SEPARATOR}\N{KELVIN SIGN}"


def apply(spark, function, values):
    df = create_small_dataframe(spark, enumerate(values), "i int, text string")
    return [
        result
        for _, result in collect_rows(
            df.select("i", function("text").alias("found")), "i"
        )
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.split_tokens,
            {
                None: [],
                "": [""],
                "...": [],
                "Hi, there.": ["hi", "there"],
                " lead": ["", "lead"],
                "a_b 3.5": ["a_b", "3", "5"],
                "don't": ["don", "t"],
                "Été ça": ["", "t", "a"],
                "\N{KELVIN SIGN}m İx": ["km", "i", "x"],
                "\N{LINE SEPARATOR}": [],
            },
        ),
        (text.words, {None: [], "": [], " Été\nça ": ["t", "a"]}),
        (
            text.unicode_words,
            {
                None: [],
                "Été ÇA_2 l'Мир": ["été", "ça_2", "l", "мир"],
                "ΣΟΦΟΣ": ["σοφος"],
                "e\N{COMBINING ACUTE ACCENT}x ½": ["e", "x", "½"],
            },
        ),
        (
            text.lines,
            {
                None: [],
                "": [],
                "\N{BOM}": [],
                "\n": [""],
                "\N{BOM}\N{BOM}a\r\n\r\nb\rc\n": ["\N{BOM}a", "", "b", "c"],
                "a\n\rb\N{LINE SEPARATOR}c": ["a", "", "b\N{LINE SEPARATOR}c"],
            },
        ),
    ],
)
def test_edge_cases(spark, function, cases):
    assert apply(spark, function, cases) == list(cases.values())


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(ALPHABET, max_size=8), min_size=40, max_size=80))
def test_split_tokens_matches_reference(spark, lines):
    assert apply(spark, text.split_tokens, lines) == [
        *map(brute_force.split_tokens, lines)
    ]


def test_long_lines_are_tokenized_without_truncation(spark):
    [tokens] = apply(spark, text.split_tokens, ["." * 100_000 + "ab " * 100_000])
    assert tokens == ["", *["ab"] * 100_000]


def test_duplicate_lines_are_tokenized_once(spark):
    lines_df = samples.table(
        spark, "corpus_lines", [("f", 7, " A b", None, samples.timestamp_at(0))] * 3
    )
    actual = collect_rows(tokenize(deduplicate_texts(lines_df)), "token_idx")
    assert actual == [("f", 7, 0, ""), ("f", 7, 1, "a"), ("f", 7, 2, "b")]


def test_hidden_and_empty_files_produce_no_lines(spark):
    files = [("_a", "x"), (".b", "x"), ("c", None), ("d", ""), ("e._", "x\ny")]
    actual_df = split_files_into_lines(
        create_small_dataframe(spark, files, "path string, content string")
    )
    assert collect_rows(actual_df, "line_no") == [("e._", 0, "x"), ("e._", 1, "y")]
