"""Shared SparkSession and dataset fixtures for the test suite."""

import os

import pytest

from tests.datasets import write_empty_facts, write_edge_case_tables
from tilth.session import build_session
from tilth.sources.versioned import VersionedTable


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, which don't benefit from the optimising JIT compiler or checksum files.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Retry failed tasks once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def medium():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def rough(tiny, tmp_path_factory):
    return write_edge_case_tables(tiny, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def empty(tiny, tmp_path_factory):
    return write_empty_facts(tiny, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing, so small tables are planned like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def crash_once(monkeypatch):
    """Return a function that injects a failure before or after the next commit to a table, matched by path suffix."""
    original_commit = VersionedTable._commit
    pending_failures = []

    def failing_commit(table, *args, **kwargs):
        failure = next(
            (
                failure
                for failure in pending_failures
                if table.path.endswith(failure[0])
            ),
            None,
        )
        if failure is None or failure[1] == "after":
            original_commit(table, *args, **kwargs)
        if failure:
            pending_failures.remove(failure)
            raise RuntimeError("simulated crash")

    monkeypatch.setattr(VersionedTable, "_commit", failing_commit)
    return lambda name, moment="before": pending_failures.append((name, moment))
