"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from stancetide.operators import ordered, skew
from stancetide.session import build_session, session_settings
from stancetide.sources.folders import Folder

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a non-UTC time zone, since results must not depend on the zone."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the sample data directory, which has one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    """Return an empty temporary folder for one test."""
    return Folder(spark, str(tmp_path))


@pytest.fixture
def as_if_huge(spark, monkeypatch) -> Iterator[None]:
    """Force small inputs through the code paths for large, skewed tables."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(ordered, "ROWS_PER_WINDOW", 2)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def shuffled_bytes(spark) -> Callable[[Callable[[], object]], int]:
    """Return a function that measures an action's shuffle write bytes with auto-broadcast off."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_file_sizes() -> dict[str, int]:
        local_dirs = map(Path, disk_block_manager.localDirsString())
        paths = (
            str(path)
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        )
        sizes = {}
        for path in paths:
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
        return sizes

    def measure(action: Callable[[], object]) -> int:
        sizes_before = get_shuffle_file_sizes()
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            action()
        return sum(
            size
            for path, size in get_shuffle_file_sizes().items()
            if path not in sizes_before
        )

    return measure


@pytest.fixture
def crash_after_write(monkeypatch):
    """Return a function that crashes a job after a sink write, before Spark commits the batch."""

    def run(sink_class: type, method_name: str, start_job) -> None:
        original_write = getattr(sink_class, method_name)

        def write_and_crash(*args):
            original_write(*args)
            raise RuntimeError("simulated crash")

        with monkeypatch.context() as patch:
            patch.setattr(sink_class, method_name, write_and_crash)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                start_job().wait()

    return run
