"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stayledger.session import build_session
from stayledger.sources import files

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so test with one far from UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def inputs(tmp_path: Path) -> Path:
    """Return a temporary path for the test's input tables."""
    return tmp_path / "inputs"


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "output")


@pytest.fixture
def stop_at(monkeypatch) -> Callable[[str], None]:
    """Return a function that makes the next write to a matching path fail just before commit."""
    write_marker = files.write_marker

    def inject_failure(path_substring: str) -> None:
        def fail_once(spark, path, line):
            if path_substring in path:
                monkeypatch.undo()
                raise InterruptedError
            write_marker(spark, path, line)

        monkeypatch.setattr(files, "write_marker", fail_once)

    return inject_failure
