from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from seqframe.cluster import MAX_BROADCAST_BYTES_CONF
from seqframe.operators.embedding import WordVectors
from seqframe.sources.store import Store
from tests import samples


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.validateSchema.enabled", "true")
        # The next three settings only reduce planning time for small jobs.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return data_dir


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so small inputs are partitioned like large ones."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        yield


@pytest.fixture(params=[1 << 20, 600], ids=["broadcast", "too_large_to_broadcast"])
def any_budget(request, spark) -> Iterator[None]:
    """Run a test twice, with lookup tables below and above the broadcast size limit."""
    with setting(spark, MAX_BROADCAST_BYTES_CONF, request.param):
        yield


@pytest.fixture
def vectors(spark) -> WordVectors:
    return samples.word_vectors(spark)


@pytest.fixture
def any_vectors(spark, any_budget) -> WordVectors:
    return samples.word_vectors(spark)
