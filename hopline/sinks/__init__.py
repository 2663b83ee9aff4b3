"""Table writers: partitioned overwrite and append with schema checks, and dated landing."""

from hopline.sinks.tables import (
    SchemaChangeError,
    land_snapshot,
    read_landed,
    read_table,
    stored_schema,
    write_table,
)

__all__ = ["SchemaChangeError", "land_snapshot", "read_landed", "read_table", "stored_schema", "write_table"]
