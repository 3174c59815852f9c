"""Batch and streaming readers for the input tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.errors import MissingInputError, UnusableDataError
from riskframe.sources import files
from riskframe.sources.schemas import TABLE_SCHEMAS

FORMATS = ("parquet", "csv", "json")

# CSV headers that differ from their column name by more than case and punctuation.
_HEADER_ALIASES = {
    "time": "time_s",
    "class": "is_fraud",
    "avg_anomaly_score": "anomaly_score",
}


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Find the file or directory ``<name>.parquet``, ``<name>.csv`` or ``<name>.json`` in ``data_dir``."""
    for extension in FORMATS:
        if files.exists(spark, path := f"{data_dir}/{name}.{extension}"):
            return path
    raise MissingInputError(
        f"input table {name} not found: expected {data_dir}/{name}.parquet (or .csv, .json)"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_file(
        spark, resolve_table_path(spark, data_dir, name), TABLE_SCHEMAS[name]
    )


def read_file(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``path`` with ``schema``. The extension selects JSON Lines, CSV with a header, or Parquet (the default)."""
    files.require_path(spark, path, "input")
    if _infer_format(path) == "csv":
        return _conform_to_schema(_with_csv_options(spark.read).csv(path), schema, path)
    return spark.read.schema(schema).format(_infer_format(path)).load(path)


def get_stored_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the column names of a Parquet or JSON input.

    Return None if there are no files, or for CSV, whose header is validated on read.
    """
    if (
        _infer_format(path) == "csv"
        or not spark.read.text(files.require_path(spark, path, "input")).inputFiles()
    ):
        return None
    return spark.read.format(_infer_format(path)).load(path).columns


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files in its directory."""
    path = resolve_table_path(spark, data_dir, name)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    source_path = f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
    if _infer_format(path) == "csv":
        header_schema = _with_csv_options(spark.read).csv(path).schema
        return _conform_to_schema(
            _with_csv_options(reader).schema(header_schema).csv(source_path),
            TABLE_SCHEMAS[name],
            path,
        )
    return (
        reader.schema(TABLE_SCHEMAS[name]).format(_infer_format(path)).load(source_path)
    )


def read_wide(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Read the ``train`` or ``test`` split of the wide transactions, left-joined with the identity table."""
    identity_df = read_table(spark, data_dir, "wide_identity")
    return read_table(spark, data_dir, f"wide_{split}").join(
        identity_df, "transaction_id", "left"
    )


def _infer_format(path: str) -> str:
    extension = path.rstrip("/").rpartition(".")[2]
    return extension if extension in FORMATS else "parquet"


def _with_csv_options(reader):
    return reader.options(header=True, escape='"', enforceSchema=False)


def _conform_to_schema(raw_df: DataFrame, schema: StructType, path: str) -> DataFrame:
    """Rename and cast CSV columns such as ``TransactionAmt`` or ``id-01`` to ``schema``. Invalid values become null."""

    def normalize_name(name: str) -> str:
        return re.sub(r"[^a-z0-9]", "", _HEADER_ALIASES.get(name.lower(), name.lower()))

    headers = {normalize_name(header): header for header in raw_df.columns}
    if missing_columns := [
        field.name for field in schema if normalize_name(field.name) not in headers
    ]:
        raise UnusableDataError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    select_exprs = []
    for field in schema:
        value_expr = f"`{headers[normalize_name(field.name)]}`"
        data_type = field.dataType.simpleString()
        if data_type in ("int", "bigint"):
            # Exports write integers as "315.0" when the column has missing values.
            value_expr = f"regexp_replace({value_expr}, '[.]0*$', '')"
        select_exprs.append(f"try_cast({value_expr} AS {data_type}) AS {field.name}")
    return raw_df.selectExpr(*select_exprs)
