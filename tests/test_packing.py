from itertools import groupby

import pytest

from seqframe.functions.text import words
from seqframe.operators.tokens import index_tokens
from seqframe.plans import block_tables
from seqframe.reports.corpus import block_sources
from tests import brute_force, samples
from tests.samples import timestamp_at, collect_rows

pytestmark = pytest.mark.usefixtures("many_tasks")

TOKENS = [
    (path, line_no, i, token)
    for path, line_no, text, *_ in sorted(
        set(samples.make_line_rows()), key=lambda row: row[:2]
    )
    for i, token in enumerate(brute_force.split_tokens(text))
]
FILES = [
    ("b", "one two\n\nthree", timestamp_at(1)),
    ("a", "four five six", timestamp_at(2)),
    ("B", "\N{BOM}seven", timestamp_at(2)),
    ("_hidden", "never", timestamp_at(3)),
    ("empty", None, timestamp_at(3)),
    ("z", " eight nine ten eleven twelve", timestamp_at(4)),
]


def expected_blocks(tokens, block_len):
    return [
        (i, chunk, len(chunk))
        for i, chunk in enumerate(brute_force.split_into_chunks(tokens, block_len))
    ]


@pytest.fixture
def lines(spark):
    return samples.table(spark, "corpus_lines", samples.make_line_rows())


def test_token_positions_are_contiguous(lines):
    assert collect_rows(index_tokens(lines), "pos") == [
        (pos, *row) for pos, row in enumerate(TOKENS)
    ]


def test_blocks_map_to_source_lines(lines):
    expected = []
    for key, group in groupby(
        enumerate(TOKENS), lambda item: (item[0] // 7, item[1][0])
    ):
        (pos, first), *_, (_, last) = 2 * (group_tokens := list(group))
        expected.append((*key, pos % 7, len(group_tokens), first[1], last[1]))
    assert collect_rows(block_sources(lines, 7), "block_id", "path") == expected


@pytest.mark.parametrize("block_len", [3, 4])
def test_incremental_load_matches_full_load(spark, store, block_len):
    for n_files in (0, 1, 3, 5, 6, 6):
        files = samples.table(spark, "corpus_files", FILES[:n_files])
        n_tokens = block_tables.append_files(files, block_len, store)
    tokens = "one two  three seven four five six  eight nine ten eleven twelve".split(
        " "
    )
    assert n_tokens == len(tokens)
    assert collect_rows(block_tables.read_blocks(store), "block_id") == expected_blocks(
        tokens, block_len
    )


def test_retrying_interrupted_load_does_not_duplicate_tokens(spark, store, monkeypatch):
    files = samples.table(spark, "corpus_files", FILES[1:2])
    extend_blocks = block_tables.extend_blocks

    def write_then_fail(*args):
        extend_blocks(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(block_tables, "extend_blocks", write_then_fail)
        block_tables.append_files(files, 2, store)
    block_tables.append_files(files, 2, store)
    expected = expected_blocks(["four", "five", "six"], 2)
    assert collect_rows(block_tables.read_blocks(store), "block_id") == expected
    with pytest.raises(ValueError, match="hold 2 tokens"):
        block_tables.append_files(files, 3, store)
