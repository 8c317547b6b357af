"""Explicit schemas for the input tables. Schemas are never inferred, so IDs are always read as strings."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


REGISTRY = schema(
    row_key=LONG,
    ext_id=TEXT,
    id_prefix=TEXT,
    id_number=LONG,
    namespace_key=LONG,
    entity_key=LONG,
    entity_type_key=LONG,
    is_private=INT,
    is_preferred=INT,
    created_by=LONG,
    modified_by=LONG,
    created_on=DATE,
    modified_on=DATE,
)
REGISTRY_REQUIRED_COLUMNS = (
    "row_key",
    "ext_id",
    "namespace_key",
    "entity_key",
    "entity_type_key",
)

FEED = schema(ext_id=TEXT)
FEED_ARCHIVE = schema(
    line_id=LONG, run_date=DATE, ext_id=TEXT, listed_at=TIMESTAMP, received_at=TIMESTAMP
)
TEXT_LINES = schema(line=TEXT)

TABLES = {
    "registry": REGISTRY,
    "id_namespaces": schema(namespace_key=LONG, name=TEXT),
    "entity_types": schema(entity_type_key=LONG, name=TEXT),
    "load_users": schema(user_key=LONG, name=TEXT),
    "load_settings": schema(
        load_id=LONG,
        source_name=TEXT,
        target_name=TEXT,
        type_name=TEXT,
        user_name=TEXT,
        db=TEXT,
        organism=TEXT,
        tag=TEXT,
        max_rows=INT,
    ),
    "feed": FEED,
    "feed_archive": FEED_ARCHIVE,
    "search_responses": schema(
        response_id=LONG, run_date=DATE, fetched_at=TIMESTAMP, xml=TEXT
    ),
    "gene_catalog": schema(ext_id=TEXT, db=TEXT, organism=TEXT, tags=ArrayType(TEXT)),
    "bulk_lines": schema(line_id=LONG, file_name=TEXT, line=TEXT),
}
