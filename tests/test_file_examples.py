from seqframe.streaming.file_examples import _build_version_predicate
from tests.samples import collect_rows


def test_buckets_with_same_min_version_share_one_predicate(spark):
    min_versions = {bucket: 1 + bucket % 2 for bucket in range(200)}
    lines = spark.range(256 * 3).selectExpr(
        "id % 256 AS bucket", "id DIV 256 AS version"
    )
    expected = [
        (bucket, v)
        for bucket, min_version in min_versions.items()
        for v in range(min_version, 3)
    ]
    assert (
        sorted(collect_rows(lines.filter(_build_version_predicate(min_versions))))
        == expected
    )
    assert (
        _build_version_predicate(min_versions).count("version") == 2
        and lines.filter(_build_version_predicate({})).isEmpty()
    )
