"""Test helpers for the Spark session, config overrides, DuckDB reference data, text files and failure injection."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import SparkSession

from farreach.limits import SETTING_PREFIX
from farreach.session import build_session
from farreach.sources.store import JobFolder
from farreach.sources.tables import SCHEMAS, table_path
from tests.support.brute import Point

# Limits low enough that a few hundred rows exercise the code paths designed for billions.
TIGHT_LIMITS = {
    "broadcast_bytes": 4000,
    "task_rows": 100,
    "solver_rows": 50,
    "tree_rows": 100,
    "tile_rows": 16,
    "top_rows": 20,
}


def build_local_session() -> SparkSession:
    return build_session(
        "farreach-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            # The tests run thousands of tiny jobs, too short to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )


def get_sample_dir() -> Path:
    """Return the directory of the sample tables, or skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "this test reads the sample tables: set TEST_DATA_DIR to the folder that holds sf0.01"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


class ReferenceDataset:
    def __init__(self, data_dir: Path | str):
        self.folder = str(data_dir)
        self.duckdb = duckdb.connect()
        for name in SCHEMAS:
            path = Path(table_path(self.folder, name))
            self.duckdb.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)

    def rows(self, query: str) -> list[tuple]:
        return self.duckdb.sql(query).fetchall()

    def points(
        self, source: str, group: str = "NULL", weight: str = "1", key: str = "point_id"
    ) -> list[Point]:
        """Return the rows of a table or subquery as points, ordered by id."""
        return [
            Point(*row)
            for row in self.rows(
                f"SELECT {key}, features, {weight}, {group} FROM {source} ORDER BY 1"
            )
        ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_limits(spark: SparkSession, **values: int):
    return settings(
        spark, {SETTING_PREFIX + name: value for name, value in values.items()}
    )


def write_text_files(parent: Path, **files: str) -> str:
    """Write text files to the ``source`` directory under ``parent`` and return its path."""
    source_dir = parent / "source"
    source_dir.mkdir(exist_ok=True)
    for name, text in files.items():
        (source_dir / name).write_bytes(text.encode())
    return str(source_dir)


@contextmanager
def stopped_before(table: str) -> Iterator[None]:
    """Inject a failure after ``table`` is computed but before it is published, and assert that the job raises it."""
    original_move = JobFolder.move

    def failing_move(store: JobFolder, name: str, new_name: str) -> None:
        if new_name == table:
            raise OSError("stopped by the test")
        original_move(store, name, new_name)

    with patch.object(JobFolder, "move", failing_move), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
