"""Helpers for building small tables and comparing results."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.schemas import TABLES
from starsift.sources.folders import create_literal_df

START = datetime(2024, 6, 22, 23, 59, 59, 120999, UTC)


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def review_json(
    content="good quick delivery", rating=5, created="2024-06-16 20:30:00", **overrides
):
    fields = {
        "content": content,
        "rating": rating,
        "timeline": {"review_created_date": created},
    }
    return json.dumps({**fields, **overrides})


def write_table(data_dir, name, rows):
    schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, f"{data_dir}/{name}.parquet")


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps normalized to UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    def normalize_value(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        return value

    rows = [tuple(map(normalize_value, row)) for row in rows]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def make_message_rows(payloads, first_offset=0):
    """Build message rows five hours apart, with non-contiguous offsets and cycling product keys."""
    return [
        (
            first_offset + 3 * n,
            [None, "1", "2"][n % 3],
            START + timedelta(hours=5 * n),
            payload,
        )
        for n, payload in enumerate(payloads)
    ]


def create_df(spark, schema, rows):
    return create_literal_df(spark, TABLES.get(schema, schema), rows)


def delete_last_commit(checkpoint):
    """Force a stream to replay its last micro-batch, simulating a crash just before the commit."""
    commits_dir = Path(checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_data_file_mtimes(data_dir):
    return {path: path.stat().st_mtime_ns for path in Path(data_dir).rglob("part-*")}
