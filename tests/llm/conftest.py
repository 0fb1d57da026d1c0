"""Fixtures for the corpus tests."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from tokenizers import Tokenizer

from stayledger.llm import frames
from stayledger.llm.tokenizing import DEFAULT_VOCABULARY
from stayledger.session import get_shared_dir

pytest.register_assert_rewrite("tests.llm.corpora")


@pytest.fixture
def sample(data_dir: Path) -> Path:
    """Return the directory of the 1,000-document sample dataset."""
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def encode() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that converts a full text to token IDs in one tokenizer call."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def no_broadcasts(monkeypatch, configure) -> None:
    """Disable broadcast joins, as if every table exceeded the broadcast threshold."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each table written during the test."""
    plans = []

    def with_plan_capture(write: Callable[..., None]) -> Callable[..., None]:
        def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.fixture
def only_built_in_steps(written_plans) -> Iterator[None]:
    """Fail if the plan of any written table uses a Python UDF, cross join or nested loop join."""
    yield
    plans = "\n".join(written_plans)
    assert plans and not re.search(
        "Python|Pandas|InArrow|CartesianProduct|NestedLoop", plans
    )


@pytest.fixture
def unread_tables(spark) -> Callable[[DataFrame], set[str]]:
    """Return a function that finds new tables in the shared directory that a result doesn't read."""
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_paths = set(shared_dir.iterdir())

    def find_orphaned_tables(result_df: DataFrame) -> set[str]:
        tables = (
            path
            for path in set(shared_dir.iterdir()) - existing_paths
            if any(path.rglob("*.parquet"))
        )
        return {
            table.name
            for table in tables
            if table.name not in " ".join(result_df.inputFiles())
        }

    return find_orphaned_tables
