import os.path
import random
from collections import Counter

import pytest

from seqframe.llm.frames import scratch_tables
from seqframe.llm.line_dedup import remove_repeated_lines
from seqframe.llm.suffix_array import build_suffix_array
from seqframe.sources.tables import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_clashes,
)
from tests.samples import collect_rows


def deduplicate_by_brute_force(texts, min_lines, min_chars, shared_lines):
    seen = set()
    deduplicated = {}
    doc_freq = Counter()
    for text in texts.values() if shared_lines else ():
        doc_freq.update(
            {line.strip(" \t\x0b\x0c\r") for line in (text or "").split("\n")}
        )
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        stripped_lines = [line.strip(" \t\x0b\x0c\r") for line in lines]
        non_blank = [
            (i, content) for i, content in enumerate(stripped_lines) if content
        ]
        runs = [
            non_blank[i : i + min_lines] for i in range(len(non_blank) - min_lines + 1)
        ]
        single_line_candidates = [
            line
            for line in non_blank
            if len(line[1]) >= min_chars or doc_freq[line[1]] > 1
        ]
        runs += [[line] for line in single_line_candidates if min_lines > 1]
        deleted = set()
        for indices, content in (zip(*run) for run in runs):
            deleted.update(indices if content in seen else ())
            seen.add(content)
        remaining_lines = [line for i, line in enumerate(lines) if i not in deleted]
        deduplicated[doc_id] = (text and "\n".join(remaining_lines), len(deleted))
    return deduplicated


@pytest.mark.usefixtures("many_tasks")
def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(0)
    prefix = rng.choices([1, 2], k=27)
    sequences = [
        [1] * 21,
        prefix + [3],
        prefix + [2, 1],
        prefix,
        prefix,
        [1, 2] * 9,
        [7],
    ]
    # Two sequences per document, with a gap in the positions between them.
    suffix_by_position = {
        (n // 2, 100 * (n % 2) + i): sequence[i:]
        for n, sequence in enumerate(sequences)
        for i in range(len(sequence))
    }
    sorted_suffixes = sorted(suffix_by_position.values())
    rows = [(*position, suffix[0]) for position, suffix in suffix_by_position.items()]
    symbols = create_small_dataframe(spark, rows, "doc_id long, pos int, symbol long")
    with scratch_tables(spark, "test") as save:
        suffix_array = build_suffix_array(symbols, save, small_bucket=9)
        ranks = collect_rows(suffix_array.suffixes.select("doc_id", "pos", "rank"))
        entries = collect_rows(
            suffix_array.entries.select("rank", "n_rows", "lcp"), "rank"
        )
    assert sorted(ranks) == [
        (*position, sorted_suffixes.index(suffix))
        for position, suffix in suffix_by_position.items()
    ]
    assert entries == [
        (
            rank,
            sorted_suffixes.count(suffix),
            len(os.path.commonprefix([previous, suffix])),
        )
        for rank, (previous, suffix) in enumerate(
            zip([[], *sorted_suffixes], sorted_suffixes)
        )
        if previous != suffix
    ]


@pytest.mark.parametrize("shared_lines", [False, True])
@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 50), (3, 9)])
def test_line_deduplication_matches_brute_force(
    spark, min_lines, min_chars, shared_lines
):
    rng = random.Random(min_lines)
    choices = ["a", "b", " a\r", "c", "", " ", "a long line", "another long line"]
    texts = {
        3 * n
        - 9: "\n".join(rng.choice([*choices, f"own {n} {i}"]) for i in range(n % 14))
        for n in range(60)
    }
    texts |= dict(
        enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *["p\nq\nr\ns"] * 400], 1000)
    )
    dedup_args = min_lines, min_chars, shared_lines
    actual = collect_rows(
        remove_repeated_lines(documents(spark, texts), *dedup_args), "doc_id"
    )
    expected = deduplicate_by_brute_force(texts, *dedup_args)
    assert {
        doc_id: (text, n_removed) for doc_id, text, n_removed, _ in actual
    } == expected
    assert actual[-1][3] == [
        {"line": 0, "n_lines": 4, "source_id": 1012, "source_line": 0}
    ]


def test_short_lines_are_removed_only_when_shared_across_documents(spark):
    texts = {n: f"start {n}\nShare this\nend {n}" for n in range(300)}
    texts |= {300: "x\nown\nx", 301: "ok\nmine\nok", 302: " ok\r"}
    actual = collect_rows(remove_repeated_lines(documents(spark, texts)), "doc_id")
    deduplicated = [f"start {n}\nend {n}" for n in range(1, 300)]
    assert [row[1] for row in actual] == [
        texts[0],
        *deduplicated,
        texts[300],
        "ok\nmine",
        "",
    ]
    assert actual[299][3] == [
        {"line": 1, "n_lines": 1, "source_id": 0, "source_line": 1}
    ]


def test_handles_short_lines_null_or_duplicate_ids_and_conflicting_columns(spark):
    rows = [(1, "}\na\nb"), (1, "}\na\nb"), (None, "c\nd"), (2, "}\nc\nd\na\n\nb")]
    result = remove_repeated_lines(with_clashes(documents(spark, rows), "runs"))
    assert collect_rows(result.select("doc_id", "text"), "doc_id") == [
        (1, "}\na\nb"),
        (2, "c\nd\n"),
    ]
    assert preserves_conflicting_columns(result)


def test_deduplicates_long_document_in_one_pass_with_downstream_filter(spark):
    unique_text = "\n".join(f"line {n}" for n in range(100_000))
    result = remove_repeated_lines(
        documents(spark, {1: "a\nb", 2: f"{unique_text}\na\nb"})
    )
    assert collect_rows(result.filter("length(text) > 3").select("text")) == [
        (unique_text,)
    ]
