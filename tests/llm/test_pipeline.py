import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from seqframe.llm.frames import save_result
from seqframe.sources.tables import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    generate_text,
    with_clashes,
)
from tests.samples import collect_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "\nThis made-up footer is long enough to be deleted as a line by itself."
TEXTS = {n: generate_text(random.Random(n), 60).replace("\n", " ") for n in range(100)}
# The made-up word "grob" is a placeholder for a toxic term.
TEXTS |= {n: f"{TEXTS[n]} grob" for n in range(80, 100)}
TEXTS |= {
    1: TEXTS[1] + FOOTER,
    2: TEXTS[2] + FOOTER,
    200: TEXTS[3],
    201: TEXTS[4] + " more",
}
TEXTS |= dict(enumerate(EDGE_CASE_TEXTS, 300))


def write_tables(spark, folder, texts):
    rows = [
        (doc_id, text, None, [None, "a", "b"][(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    pq.write_table(
        create_small_dataframe(spark, rows, SCHEMA).toArrow(),
        folder / "documents.parquet",
    )
    labels = {
        "doc_id": range(95),
        "quality": [1] * 95,
        "toxic": [int(n >= 80) for n in range(95)],
    }
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    texts = [*TEXTS.items(), (5, TEXTS[5]), (None, "no id")]
    folder = write_tables(spark, tmp_path_factory.mktemp("pipeline"), texts)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    outputs = [
        with_clashes(docs, "rejected", "probabilities", "n_removed", "runs", "position")
    ]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(save_result(stage(spark, outputs[-1], folder), name))
    return outputs


def collect_texts_by_id(docs):
    return dict(collect_rows(docs.select("doc_id", "text")))


def test_intermediate_stages_preserve_input_schema(outputs):
    for docs in outputs[1:-1]:
        assert docs.dtypes == outputs[0].dtypes and preserves_conflicting_columns(docs)


def test_each_stage_drops_only_expected_documents(outputs):
    ids = [set(collect_texts_by_id(docs)) for docs in outputs[:4]]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(range(80, 100)),
        {None, 200},
        {201},
    ]


def test_duplicate_footer_is_removed_only_from_later_document(outputs):
    changed_rows = [
        row[:5] for row in collect_rows(outputs[2]) if row[1] != TEXTS[row[0]]
    ]
    assert changed_rows == [
        (2, TEXTS[2].removesuffix(FOOTER), None, "b", len(TEXTS[2]) - len(FOOTER))
    ]


def test_encodes_every_row_in_data_mixture(outputs):
    mixture_rows = collect_rows(outputs[4].select("doc_id", "text"), "doc_id")
    assert len(set(mixture_rows)) < len(mixture_rows) and set(mixture_rows) <= set(
        collect_texts_by_id(outputs[3]).items()
    )
    assert collect_rows(outputs[5].select("doc_id", "decoded_sha256"), "doc_id") == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in mixture_rows
    ]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
