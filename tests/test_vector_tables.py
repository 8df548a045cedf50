import pytest

from seqframe.plans import vector_tables
from seqframe.plans.vector_tables import EMBEDDED_BLOCKS, QUARANTINE
from tests import samples
from tests.samples import VECTORS, collect_rows

# Synthetic vector file with intentionally malformed lines.
INVALID_NUMBERS = [
    "NaN",
    "0,25",
    "0.25f",
    "1e999",
    "-",
    ".",
    "1.2.3",
    "0x1p3",
    "٣",
    "1e",
    "1\x85",
]
INVALID_NUMBERS += ["e5", ".e5", "1e+", "1e1.0", "+-1", "1-", "inf"]
LINES = [
    "a 1 2",
    "\ta  .25\t+2.5E-1 3. ",
    "a 7 8 9",
    "A -1 -2 -3",
    None,
    " \t",
    "lonely",
    "long 1 2 3 4",
    *(f"a 1 2 {number}" for number in INVALID_NUMBERS),
    *(f"w{i} {i} 0 0" for i in range(20)),
]
EXPECTED_VECTORS = {"a": [0.25, 0.25, 3], "A": [-1, -2, -3]} | {
    f"w{i}": [i, 0, 0] for i in range(20)
}


def vector_lines(spark, lines):
    return samples.table(spark, "vector_lines", reversed(list(enumerate(lines))))


def test_each_line_is_accepted_or_quarantined(spark, store, any_budget):
    vectors_df = vector_tables.load_vector_lines(vector_lines(spark, LINES), 3, store)
    assert dict(collect_rows(vectors_df)) == EXPECTED_VECTORS
    expected_quarantined = [
        (0, "a", 2, "wrong_dimension", None),
        (2, "a", 3, "repeated_word", 1),
        (4, None, 0, "blank", None),
        (5, None, 0, "blank", None),
        (6, "lonely", 0, "wrong_dimension", None),
        (7, "long", 4, "wrong_dimension", None),
        *((8 + i, "a", 3, "bad_number", None) for i in range(len(INVALID_NUMBERS))),
    ]
    assert collect_rows(store.read(QUARANTINE), "line_no") == [
        (*row, LINES[row[0]]) for row in expected_quarantined
    ]


def test_upsert_rewrites_only_affected_blocks(spark, store, any_vectors):
    blocks = [["w1", "w2", "w1"], ["w2", "nil"], ["new", "other"], ["void"], [], None]
    blocks_df = samples.table(
        spark, "token_blocks", [(i, None, tokens) for i, tokens in enumerate(blocks)]
    )
    vector_tables.store_embedded_blocks(blocks_df, any_vectors, store)
    initial_files = set(store.read(EMBEDDED_BLOCKS).inputFiles())
    updates_df = vector_lines(
        spark, ["w1 1 1 1", "nil -0 0.0 0e5", "new 2 2 2", "void 0 0 0", "w2 x"]
    )

    merged_df = vector_tables.upsert_vector_lines(updates_df, 3, store)
    statuses = {word: status for word, _, status in collect_rows(merged_df)}
    expected_upsert_statuses = {
        "w1": "changed",
        "nil": "same",
        "new": "added",
        "void": "added",
    }
    assert statuses == dict.fromkeys(VECTORS, "kept") | expected_upsert_statuses
    stored_df = store.read(EMBEDDED_BLOCKS)
    assert collect_rows(
        stored_df.select("block_id", "n_changed", "n_oov", "vectors"), "block_id"
    ) == [
        (0, 2, 0, [[1, 1, 1], VECTORS["w2"], [1, 1, 1]]),
        (1, 0, 0, [VECTORS["w2"], [0, 0, 0]]),
        (2, 1, 1, [[2, 2, 2], [0, 0, 0]]),
        (3, 0, 0, [[0, 0, 0]]),
    ]
    rewritten_df = spark.read.parquet(*set(stored_df.inputFiles()) - initial_files)
    assert collect_rows(rewritten_df.select("block_id"), "block_id") == [
        (0,),
        (2,),
        (3,),
    ]

    rerun_df = vector_tables.upsert_vector_lines(updates_df, 3, store)
    assert collect_rows(rerun_df.drop("status"), "word") == collect_rows(
        merged_df.drop("status"), "word"
    )
    assert set(store.read(EMBEDDED_BLOCKS).inputFiles()) == set(stored_df.inputFiles())
