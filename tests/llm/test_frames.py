import pytest
from pyspark.sql.functions import count, desc, spark_partition_id

from seqframe.cluster import get_shared_dir
from seqframe.llm.frames import deduplicate_by_id, salted_join, save_result
from tests.conftest import setting
from tests.llm.samples import documents, with_clashes
from tests.samples import collect_rows


@pytest.mark.usefixtures("many_tasks")
def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    lookup_df = (
        skewed_df.filter("key < 20000").groupBy("key").agg(count("*").alias("n_rows"))
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
        actual = collect_rows(
            joined_df.select("id", "key", "n_rows", spark_partition_id()), "id"
        )
    expected_df = skewed_df.join(lookup_df, "key", "left").select("id", "key", "n_rows")
    assert [row[:3] for row in actual] == collect_rows(expected_df, "id")
    assert len({partition_id for _, key, _, partition_id in actual if key == -1}) > 4


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    docs = with_clashes(documents(spark, rows))
    first, second = (
        collect_rows(deduplicate_by_id(df), "doc_id")
        for df in (docs, docs.sort(desc("text")))
    )
    assert first == second and [row[0] for row in first] == [1, 2]
