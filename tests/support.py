"""Helpers for building small tables and for comparing results with their SQL definitions."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labmart.schemas import FEED_TABLES, OPERATIONAL_TABLES

INPUT_TABLES = (*OPERATIONAL_TABLES, *FEED_TABLES)
START_TIME = datetime(2026, 3, 1, tzinfo=UTC)


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_uuid(number: int) -> str:
    """Return a deterministic UUID that sorts by ``number``."""
    return f"00000000-0000-4000-8000-{number:012d}"


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def date_at(number: int) -> date:
    return date(2025, 1, 1) + timedelta(days=number)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all twelve input tables. Omitted tables are empty, and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        schema = to_arrow_schema(StructType.fromDDL(table.ddl))
        rows = rows_by_table.pop(table.name, [])
        assert all(set(row) <= set(table.columns) for row in rows), table.name
        typed_rows = [_coerce_value(row, pa.struct(schema)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(typed_rows, schema), folder / f"{table.name}.parquet"
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def to_local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(folder) / f"{table.name}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table.name} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, order and types, and equal rows within floating-point tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    row_pairs = zip(
        _sorted_rows(actual.select(sort_columns)),
        _sorted_rows(expected.select(sort_columns)),
    )
    for actual_row, expected_row in row_pairs:
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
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


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            field.name: _coerce_value(value.get(field.name), field.type)
            for field in data_type
        }
    if pa.types.is_list(data_type):
        return [_coerce_value(item, data_type.value_type) for item in value]
    return Decimal(str(value)) if pa.types.is_decimal(data_type) else value


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "local time"
        return (
            f"list of {normalize_type(data_type.value_type)}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value) -> tuple:
        return (value is None, repr(value) if isinstance(value, list | dict) else value)

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
