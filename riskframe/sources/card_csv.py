"""Parse card transactions from raw CSV lines, quarantining malformed lines instead of failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import is_finite
from riskframe.functions.text import DECIMAL_PATTERN
from riskframe.sources import files
from riskframe.sources.schemas import CARD_CSV_SCHEMA

ACCEPTED = "accepted"
SKIPPED = "skipped"
QUARANTINED = "quarantined"

_VALUE_COLUMNS = CARD_CSV_SCHEMA.names[:-1]


def _build_field_pattern(value_pattern: str) -> str:
    return rf' *+(?:" *+{value_pattern} *+"|{value_pattern}) *+'


_BLANK_PATTERN = r"\A\s*\z"
_HEADER_PATTERN = rf"\A\uFEFF?{_build_field_pattern('Time')}(?:,|\z)"
_NUMERIC_FIELDS_PATTERN = rf"\A(?:{_build_field_pattern(f'(?:{DECIMAL_PATTERN})?')},){{{len(_VALUE_COLUMNS)}}}"
_RECORD_PATTERN = rf"{_NUMERIC_FIELDS_PATTERN}{_build_field_pattern('[01]')}\z"


def read_card_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at ``path`` as raw ``(file_name, line_text)`` rows."""
    lines = spark.read.text(files.require_path(spark, path, "card CSV input"))
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
    )


def parse_card_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``outcome``, with typed card columns for accepted lines and a ``reason`` for the rest.

    Lines are validated as text before parsing, because the CSV parser accepts tokens such as ``NaN`` and
    ``1d`` as numbers and pads short lines with nulls.
    """
    line_text = F.col("line_text")
    delimiter_count = F.regexp_count(
        F.regexp_replace(line_text, '"[^"]*"', ""), F.lit(",")
    )
    reason = (
        F.when(line_text.rlike(_RECORD_PATTERN), F.lit(None))
        .when(line_text.rlike(_BLANK_PATTERN), "blank")
        .when(line_text.rlike(_HEADER_PATTERN), "header")
        .when(delimiter_count != len(_VALUE_COLUMNS), "field_count")
        .when(line_text.rlike(_NUMERIC_FIELDS_PATTERN), "bad_label")
        .otherwise("bad_number")
    )
    record = F.from_csv(
        F.when(F.col("reason").isNull(), F.translate(line_text, '" ', "")),
        CARD_CSV_SCHEMA.simpleString(),
    )
    parsed_df = lines.withColumn("reason", reason).withColumn("_record", record)

    has_overflow = ~is_finite(
        F.greatest(*(F.abs(f"_record.{name}") for name in _VALUE_COLUMNS))
    )
    validated_df = parsed_df.withColumn(
        "reason", F.when(has_overflow, "bad_number").otherwise(F.col("reason"))
    )
    outcome = (
        F.when(F.col("reason").isNull(), ACCEPTED)
        .when(F.col("reason").isin("blank", "header"), SKIPPED)
        .otherwise(QUARANTINED)
    )
    return validated_df.select(
        *lines.columns, outcome.alias("outcome"), "reason", "_record.*"
    )
