"""Shared test helpers."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tickfold.session import build_session


def start_session(work_dir: Path) -> SparkSession:
    """Start a local session that retries failed tasks once and stores its files in ``work_dir``."""
    return build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(work_dir / "catalog"),
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={work_dir}",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@contextmanager
def changed_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override the session configuration and restore it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table(schema_ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from SQL column definitions and row tuples."""
    connection = duckdb.connect()
    connection.sql(f"CREATE TABLE shape ({schema_ddl})")
    schema = connection.table("shape").to_arrow_table().schema
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write each table to a single Parquet file and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def get_file_mtimes(root_dir: str) -> dict[Path, int]:
    """Return the modification time of every file under a local directory."""
    paths = Path(root_dir.removeprefix("file:")).rglob("*")
    return {path: path.stat().st_mtime_ns for path in paths if path.is_file()}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect a DataFrame and count the occurrences of each row tuple."""
    return Counter(map(tuple, df.collect()))


def get_plan_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Return ``metric`` for each matching plan operator. Collect ``df`` with AQE disabled first."""
    stack = [df._jdf.queryExecution().executedPlan()]
    metric_values = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName().startswith(operator):
            metric_values.append(node.metrics().apply(metric).value())
    return metric_values


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each stage run in the block."""
    context, stages = spark.sparkContext._jsc.sc(), []
    first_job_id = context.dagScheduler().nextJobId()
    yield stages
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().nextJobId())
    jobs = filter(None, map(spark.sparkContext.statusTracker().getJobInfo, job_ids))
    stages += map(
        context.statusStore().lastStageAttempt, {n for j in jobs for n in j.stageIds}
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the DuckDB result, in any row order, within float tolerance."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()

    actual_rows = _sorted_rows(df.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        if actual_row != expected_row:
            assert all(
                map(_values_match, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
