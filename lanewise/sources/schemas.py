"""Schema definitions for the input tables and the report, mapping column names to Spark types."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    ShortType,
    StructType,
)

Schema = Mapping[str, str]

CATALOG_SCHEMAS: dict[str, Schema] = {
    "analysis_groups": {
        "analysis_group_idx": "bigint",
        "service_idx": "bigint",
        "project_idx": "bigint",
        "auto_delivery_group_idx": "bigint",
        "merge_analysis_group_indexes": "string",
        "descriptors": "array<struct<domain_name: string, value_text: string>>",
        "contacts": "array<struct<relation_customer: string, customer_class: string>>",
    },
    "analyses": {
        "analysis_idx": "bigint",
        "analysis_group_idx": "bigint",
        "is_pure": "int",
        "library_idx": "bigint",
        "sample_idx": "bigint",
        "run_idx": "bigint",
    },
    "libraries": {
        "library_idx": "bigint",
        "library_name": "string",
        "library_output": "decimal(18,4)",
        "request_library_size": "int",
        "library_size": "int",
        "expected_completion_at": "timestamp_ntz",
        "kit": "string",
        "alias_kit": "string",
        "is_pure": "int",
        "sample_idx": "bigint",
        "started_by": "array<string>",
    },
    "samples": {
        "sample_idx": "bigint",
        "delivery_name": "string",
        "sample_qc_idx": "bigint",
        "library_idx": "bigint",
    },
    "runs": {
        "run_idx": "bigint",
        "run_name": "string",
        "lane": "int",
        "used_i7_sequence": "string",
        "used_i5_sequence": "string",
        "planned_output": "decimal(18,4)",
        "r1_report_path": "string",
        "r2_report_path": "string",
        "add_output": "decimal(18,4)",
        "is_use": "int",
        "library_index": (
            "struct<library_index_idx: bigint, kit: string, i7_name: string, i5_name: string,"
            " i7_sequence: string, i5_sequence: string>"
        ),
    },
    "run_run_group": {"run_idx": "bigint", "run_group_idx": "bigint"},
    "run_groups": {
        "run_group_idx": "bigint",
        "read_mode": "string",
        "flow_cell_id": "string",
        "status": "string",
    },
    "seq_results": {
        "seq_idx": "bigint",
        "run_idx": "bigint",
        "n_count": "bigint",
        "readlength": "string",
        "readlength_1": "int",
        "readlength_2": "int",
        "totalreads": "bigint",
        "totalbases": "bigint",
        "q30_more_bases_r1": "bigint",
        "q30_more_bases_r2": "bigint",
        "q20_more_bases_r1": "bigint",
        "q20_more_bases_r2": "bigint",
        "q30_more_reads_r1": "bigint",
        "q30_more_reads_r2": "bigint",
        "q20_more_reads_r1": "bigint",
        "q20_more_reads_r2": "bigint",
        "rawdata": (
            "array<struct<rawdata_group_idx: bigint, is_final: int, rawdata_path_idx: bigint,"
            " server_ip: string, rawdata_path: string>>"
        ),
        "measured_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    "delivery_details": {
        "auto_delivery_group_idx": "bigint",
        "library_idx": "bigint",
        "request_trimming": "string",
        "request_read": "string",
        "status": "string",
    },
}

TABLE_SCHEMAS: dict[str, Schema] = {
    **CATALOG_SCHEMAS,
    "export_requests": {
        "request_id": "bigint",
        "id_text": "string",
        "requested_at": "timestamp_ntz",
    },
    "manifest_files": {
        "manifest_name": "string",
        "saved_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "storage_files": {
        "dir_path": "string",
        "file_name": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp_ntz",
        "listed_at": "timestamp_ntz",
    },
    "lane_capacities": {
        "lot_idx": "bigint",
        "read_mode": "string",
        "lane_gb": "decimal(18,4)",
    },
}

# Delivery report columns, in customer-facing order.
REPORT_SCHEMA: Schema = {
    "library_name": "string",
    "delivery_name_array": "string",
    "kit_array": "string",
    "species": "string",
    "request_library_size": "int",
    "library_size": "int",
    "service_output": "string",
    "library_output": "string",
    "real_output": "string",
    "totalreads": "bigint",
    "readlength_array": "string",
    "request_trimming": "string",
    "request_read": "string",
    "status": "string",
    "n_rate": "string",
    "q30_more_bases_rate_r1": "decimal(12,1)",
    "q30_more_bases_rate_r2": "decimal(12,1)",
    "q20_more_bases_rate_r1": "decimal(12,1)",
    "q20_more_bases_rate_r2": "decimal(12,1)",
    "qc_result": "string",
    "fastqc_array": "string",
    "rawdata_path_array": "string",
}

_INTEGER_DIGITS = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or cannot be cast losslessly to its declared type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Return a table's declared columns cast to their declared types, or raise :class:`SchemaMismatch`."""
    expected = StructType.fromDDL(to_ddl(TABLE_SCHEMAS[table_name]))
    if df.schema.simpleString() == expected.simpleString():
        return df
    return df.select(_conform_fields(df, df.schema, expected, table_name))


def _conform_fields(
    parent: DataFrame | Column, actual: StructType, expected: StructType, path: str
) -> list[Column]:
    missing = [name for name in expected.names if name not in actual.names]
    if missing:
        raise SchemaMismatch(f"{path} lacks {', '.join(missing)}")
    return [
        _conform_column(
            parent[name],
            actual[name].dataType,
            expected[name].dataType,
            f"{path}.{name}",
        ).alias(name)
        for name in expected.names
    ]


def _conform_column(
    column: Column, actual: DataType, expected: DataType, path: str
) -> Column:
    if actual.simpleString() == expected.simpleString():
        return column
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return F.transform(
            column,
            lambda x: _conform_column(
                x, actual.elementType, expected.elementType, path
            ),
        )
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        return F.when(
            column.isNotNull(),
            F.struct(*_conform_fields(column, actual, expected, path)),
        )
    if not _is_lossless_cast(actual, expected):
        raise SchemaMismatch(
            f"{path} is {actual.simpleString()}, not {expected.simpleString()}"
        )
    return column.cast(expected)


def _is_lossless_cast(source: DataType, target: DataType) -> bool:
    """Return whether the scalar type ``target`` can represent every value of ``source``."""
    if isinstance(source, NullType):
        return True
    if isinstance(source, IntegralType) and isinstance(target, IntegralType):
        return _INTEGER_DIGITS[type(source)] <= _INTEGER_DIGITS[type(target)]
    if isinstance(source, IntegralType):
        source = DecimalType(_INTEGER_DIGITS[type(source)], 0)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            source.scale <= target.scale
            and source.precision - source.scale <= target.precision - target.scale
        )
    return False
