"""Helpers for building input tables and reading results independently of the code under test."""

import re
from collections import Counter
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from idloom.schemas import REGISTRY, TABLES

SOURCE, TARGET, OTHER = 10, 20, 30
MARKER, PROBE = 1, 2
LOADER_USER_KEY = 7
DEFAULT_AUDIT_DATE = date(2020, 1, 1)

NAME_TABLES = {
    "id_namespaces": [
        (SOURCE, "Entrez Gene"),
        (TARGET, "GEO"),
        (OTHER, "Marker Register"),
        (40, "Gene Model"),
        (50, "Protein Store"),
    ],
    "entity_types": [(MARKER, "Marker"), (PROBE, "Probe")],
    "load_users": [(LOADER_USER_KEY, "Xref Load"), (8, "Curator")],
}


def split_id(ext_id):
    prefix, digits = re.fullmatch(r"(.*?)([0-9]*)", ext_id, re.DOTALL).groups()
    return prefix, int(digits) if digits and int(digits) < 2**63 else None


def registry_row(
    row_key,
    ext_id,
    entity_key,
    namespace_key=SOURCE,
    entity_type_key=MARKER,
    **overrides,
):
    values = (
        row_key,
        ext_id,
        *split_id(ext_id),
        namespace_key,
        entity_key,
        entity_type_key,
        0,
        1,
        8,
        8,
    )
    return tuple(
        (
            dict(zip(REGISTRY.names, (*values, DEFAULT_AUDIT_DATE, DEFAULT_AUDIT_DATE)))
            | overrides
        ).values()
    )


def as_bulk_line(row):
    return "\t".join("\\N" if value is None else str(value) for value in row)


def make_arrow_table(table_name, rows):
    schema = to_arrow_schema(TABLES[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def add_file(folder, table_name, rows):
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_tables(folder, **tables):
    """Write all input tables. Omitted tables are empty, except for the default lookup tables in NAME_TABLES."""
    for table_name in TABLES:
        add_file(folder, table_name, (NAME_TABLES | tables).get(table_name, []))
    return str(folder)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_multiset(df, *columns):
    """Collect the rows of a DataFrame into a multiset."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def create_duckdb_views(data_dir):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in TABLES:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
    return connection


def assert_equals_sql(actual_df, sql, data_dir):
    with create_duckdb_views(data_dir) as connection:
        connection.register("actual", actual_df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        assert actual_df.columns == connection.table("expected").columns
        assert (
            connection.execute("FROM actual EXCEPT ALL FROM expected").fetchall() == []
        )
        assert (
            connection.execute("FROM expected EXCEPT ALL FROM actual").fetchall() == []
        )
