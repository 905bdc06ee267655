"""Helpers for reading and writing Parquet source tables without Spark."""

import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyworks.sources.catalog import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_schema(table):
    fields = re.findall(r"(\w+) (\w+)(?:\((\d+),(\d+)\))?", SCHEMAS[table])
    return pa.schema(
        (name, _ARROW_TYPES.get(dtype) or pa.decimal128(int(p), int(s)))
        for name, dtype, p, s in fields
    )


def add_file(source, table, rows):
    """Append row tuples to a table as a new Parquet file."""
    table_dir = Path(source) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = arrow_schema(table)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def write_source(source, tables, num_files=3):
    """Write every catalog table, distributing rows round-robin across files. Omitted tables are written empty."""
    for table in SCHEMAS:
        rows = tables.get(table, [])
        for part in range(num_files if rows else 1):
            add_file(source, table, rows[part::num_files])
    return str(source)


def read_rows(source, table):
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def run_sql(source, sql):
    """Run a DuckDB query against the source tables and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
