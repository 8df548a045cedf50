"""Check the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from seqframe.queries.catalog import all_queries


@pytest.fixture
def plan_of(spark, data_root):
    def get_physical_plan(name):
        result = all_queries()[name](spark, f"{data_root}/sf0.001")
        return result._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


@pytest.fixture
def checkpointed_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return plans


@pytest.mark.parametrize(
    "name",
    [
        "anchored_windows",
        "embed_tokens",
        "pad_sequences",
        "padded_document_examples",
        "predict_next_words",
        "sliding_windows",
        "split_context_target",
        "to_tensors",
    ],
)
def test_windows_and_vectors_are_not_shuffled_by_key(plan_of, name):
    assert not re.search(
        "hashpartitioning|rangepartitioning|SinglePartition", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "audit_corpus_delivery",
        "block_sources",
        "document_examples",
        "index_tokens",
        "rank_runs",
    ],
)
def test_global_ordering_avoids_single_partition_and_python_udfs(
    plan_of, many_tasks, name
):
    assert not re.search("SinglePartition|Python|Arrow", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "document_examples",
        "index_tokens",
        "pack_sequences",
        "padded_document_examples",
        "tokenize",
    ],
)
def test_optimizer_does_not_duplicate_tokenizer_expression(plan_of, name):
    assert plan_of(name).count("regexp_extract_all") == 1


@pytest.mark.parametrize(
    ("name", "unused"),
    [
        ("pack_sequences", "arrived_at"),
        ("vector_coverage_by_file", "vector"),
        ("epoch_loss_curve", "step_ms"),
        ("average_parameters", "sent_at"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unused):
    scanned_columns = re.findall(r"FileScan parquet \[(.*?)\]", plan_of(name))
    assert scanned_columns and not any(
        f"{unused}#" in columns for columns in scanned_columns
    )


def test_stored_examples_are_read_in_one_scan_without_shuffle(plan_of):
    plan = plan_of("make_training_set")
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_window_reuse_profile_scans_blocks_once(plan_of, checkpointed_plans):
    plans = [plan_of("window_reuse_profile"), *checkpointed_plans]
    assert sum(plan.count("FileScan") for plan in plans) == 1
