"""Helpers for building small source deliveries for the load tests and inspecting results."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.geometries import point

DELIVERY_SCHEMA = pa.schema(
    {
        "row_seq": pa.int64(),
        "record_id": pa.int64(),
        "modified": pa.timestamp("us"),
        "decimalLatitude": pa.float64(),
        "decimalLongitude": pa.float64(),
        "individualCount": pa.string(),
        "locality": pa.string(),
        "geometry": pa.binary(),
    }
)


def record(row_seq: int, **changes) -> dict:
    """Build a record with valid defaults, overridden by ``changes``."""
    defaults = {
        "decimalLatitude": 2.0,
        "decimalLongitude": 1.0,
        "individualCount": "7.0",
        "locality": "reef",
    }
    return {
        "row_seq": row_seq,
        "record_id": row_seq,
        "geometry": point(1, 2),
        **defaults,
        **changes,
    }


def write_source_parquet(
    output_dir: Path, records: list[dict], name: str = "part"
) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, DELIVERY_SCHEMA), output_dir / f"{name}.parquet"
    )
    return str(output_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all columns by default) as a sorted list of tuples."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Crash(Exception):
    """Simulated failure of the entire job."""


def inject_sink_failure(
    monkeypatch,
    sink,
    method: str = "append",
    on_call: int = 1,
    after_writing: bool = False,
) -> None:
    """Patch a sink method to raise ``Crash`` on call number ``on_call``, before or after the original method runs."""
    original_method, calls = getattr(sink, method), []

    def fail_once(*args, **kwargs):
        calls.append(args)
        if len(calls) != on_call:
            return original_method(*args, **kwargs)
        if after_writing:
            original_method(*args, **kwargs)
        raise Crash

    monkeypatch.setattr(sink, method, fail_once)
