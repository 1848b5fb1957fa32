"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.operators.skew import HOT_KEY_ROWS_SETTING
from tallygate.sources.folders import publish
from tallygate.sources.tables import ALL_TABLES

# Disable broadcast joins and partition coalescing, set the hot-key threshold to 10 rows, and use a time zone with DST.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/New_York",
    HOT_KEY_ROWS_SETTING: "10",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[tuple]], part: int = 0
) -> str:
    """Add one Parquet file to each input table in ``data_dir``. Tables not in ``tables`` get an empty file."""
    for table in ALL_TABLES:
        fields = [field.split() for field in table.schema.split(",")]
        schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in tables.get(table.name, ())
        ]
        table_dir = data_dir / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_dir / f"part-{part}.parquet"
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats and making lists hashable."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(_normalize_value(value) for value in row) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[Sequence]) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected: {extra[:5]}; {len(missing)} missing: {missing[:5]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same column names, column order, types and rows as the DuckDB query result."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(sql)
    dtypes = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(
        zip(expected.columns, dtypes, strict=True)
    ), f"{actual.dtypes} against {dtypes}"
    assert_rows(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_largest_task_share(df: DataFrame) -> float:
    """Return the fraction of output rows produced by the largest task in the final stage."""
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def count_rows_read(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run ``action`` and return the total number of rows its tasks read from files."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, log_dir, action)
    )


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return per-task metrics from an event log in ``log_dir``, which must not exist yet."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def get_file_mtimes(root_dir: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``root_dir``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in root_dir.rglob("*") if path.is_file()
    }


class Stopped(Exception):
    """Raised to simulate a job being killed."""


class PublishFaultInjector:
    """Test double for ``publish`` that can be configured to fail once, after a write's files are staged."""

    def __init__(self) -> None:
        self.writes_left: int | None = None

    def stop_after(self, num_writes: int) -> None:
        self.writes_left = num_writes

    def publish(
        self, spark: SparkSession, target: str, write: Callable[[str], None]
    ) -> bool:
        def write_and_maybe_fail(path: str) -> None:
            write(path)
            if self.writes_left == 0:
                self.writes_left = None
                raise Stopped(f"Stopped while writing {target}")
            if self.writes_left is not None:
                self.writes_left -= 1

        return publish(spark, target, write_and_maybe_fail)
