"""Test data builders and assertion helpers. All ids and values are synthetic."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoplake.sources.tables import SCHEMAS

T0 = datetime(2026, 6, 10, 12)
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(**delta: float) -> datetime:
    """Return ``T0`` offset by the given ``timedelta`` arguments."""
    return T0 + timedelta(**delta)


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a table name or a DDL string; missing values are null."""
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(","))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Build a DataFrame from rows."""
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Tables that are not given are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_stream_file(
    source_dir: Path, table: str, rows: Iterable[dict | tuple]
) -> None:
    """Atomically add one Parquet file to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    temp_file = source_dir / "_draft"
    pq.write_table(arrow_table(table, rows), temp_file)
    temp_file.rename(source_dir / f"{len(list(source_dir.iterdir())):04}.parquet")


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read an entire table into a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def _lake_row(time: datetime, landed: datetime | None, values: dict) -> dict:
    partitions = zip(
        ("land_year", "land_month", "land_day", "land_hour"),
        f"{landed or time:%Y %m %d %H}".split(),
    )
    return {"event_ts": time.isoformat(), **dict(partitions), **values}


ORDER = {
    "event_type": "order_placed",
    "order_id": "o1",
    "customer_id": "cust_2",
    "product_id": "prod_3",
    "category": "home",
    "quantity": 2,
    "price": 12.5,
}
SHIPMENT = {
    "event_type": "order_shipped",
    "order_id": "o1",
    "carrier": "DHL",
    "tracking_number": "ZZ0000000001",
    "estimated_delivery": "2026-06-14T17:00:00",
}
VIEW = {
    "event_type": "page_view",
    "session_id": "s1",
    "customer_id": "cust_2",
    "product_id": "prod_3",
    "page_url": "/products/prod_3",
    "device_type": "tablet",
}


def make_order(
    time: datetime = T0, landed: datetime | None = None, **changes: object
) -> dict:
    """Build a valid ``orders_placed`` row, with optional field overrides."""
    return _lake_row(time, landed, ORDER | changes)


def shipment(
    time: datetime = T0, landed: datetime | None = None, **changes: object
) -> dict:
    """Build a valid ``orders_shipped`` row, with optional field overrides."""
    return _lake_row(time, landed, SHIPMENT | changes)


def view(
    time: datetime = T0, landed: datetime | None = None, **changes: object
) -> dict:
    """Build a valid ``page_views`` row, with optional field overrides."""
    return _lake_row(time, landed, VIEW | changes)


def payload(event: dict, **changes: object) -> str:
    """Serialize an event to JSON with field overrides, omitting fields set to ``ABSENT``."""
    values = {
        key: value for key, value in (event | changes).items() if value is not ABSENT
    }
    return json.dumps(values, default=datetime.isoformat, ensure_ascii=False)


def message(
    topic: str,
    offset: int,
    consumed_at: datetime,
    text: str | None = "{}",
    partition: int = 0,
) -> tuple:
    """Build a ``topic_messages`` row."""
    return (
        topic,
        partition,
        offset,
        consumed_at - timedelta(seconds=1),
        consumed_at,
        text,
    )


def sample(
    metric: str, seconds: float, value: float | None, instance: str = "a", **labels: str
) -> dict:
    """Build a ``metric_samples`` row timestamped ``seconds`` after ``T0``."""
    return {
        "metric": metric,
        "instance_id": instance,
        "ts": at(seconds=seconds),
        "sample_value": value,
        **labels,
    }


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance of 1e-9."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(map(_same_value, left, right))
        assert rows_match, f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame with expression ids removed."""
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


class StageMetrics(NamedTuple):
    """Record counts for a stage's input (files and caches) and shuffle write."""

    scanned: int
    shuffled: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with the metrics of the stages run inside the block."""

    def get_stage_metrics() -> dict[int, StageMetrics]:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .take(200)
        )
        return {
            stage.stageId(): StageMetrics(
                stage.inputRecords(), stage.shuffleWriteRecords()
            )
            for stage in map(stages.apply, range(stages.size()))
        }

    recorded = []
    last_stage_id = max(get_stage_metrics(), default=-1)
    yield recorded
    recorded.extend(
        metrics
        for stage_id, metrics in get_stage_metrics().items()
        if stage_id > last_stage_id
    )
