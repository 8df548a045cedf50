import pytest

from seqframe.cluster import MAX_BROADCAST_BYTES_CONF
from seqframe.operators.lookup import LookupTable
from seqframe.sources.tables import create_small_dataframe
from tests.conftest import setting
from tests.samples import collect_rows

LONG_KEY = "x" * 300
KEYS = ["k1", "absent", None, LONG_KEY] * 100 + [f"k{i}" for i in range(90, 110)]


@pytest.fixture
def rows(spark):
    return create_small_dataframe(spark, enumerate(KEYS), "i int, key string")


@pytest.fixture
def entries(spark):
    return create_small_dataframe(
        spark, [(f"k{i}", i) for i in range(100)], "key string, value int"
    )


@pytest.mark.parametrize("budget", [1 << 20, 2048, 1])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_matches_plain_join_for_any_broadcast_threshold(
    spark, rows, entries, how, budget
):
    with setting(spark, MAX_BROADCAST_BYTES_CONF, budget):
        lookup = LookupTable(entries, "key")
    assert lookup.fits == (budget == 1 << 20)
    assert collect_rows(lookup.join(rows, how), "i") == collect_rows(
        rows.join(entries, "key", how), "i"
    )


def test_hot_keys_bypass_shuffle_even_when_unmatched(spark, rows, entries):
    with setting(spark, MAX_BROADCAST_BYTES_CONF, 2048):
        hot_keys = LookupTable(entries, "key").frequent_keys(rows)
    assert {key for (key,) in collect_rows(hot_keys)} == {"k1", "absent", None}
