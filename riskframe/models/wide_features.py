"""Column selection, feature derivation and categorical encoding of the wide table for the deep model."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import finite_or_default, finite_or_default_sql
from riskframe.functions.temporal import calendar_parts
from riskframe.functions.text import category, combined_category
from riskframe.operators.dictionaries import (
    ENTRY,
    build_dictionary,
    category_counts,
    encode,
)
from riskframe.operators.rows import LABEL
from riskframe.sources import files
from riskframe.sources.schemas import numbered_columns
from riskframe.sources.workspace import materialize

ID, ELAPSED = "transaction_id", "transaction_dt"
MISSING = -1.0

# Day deltas that increase over time. Subtracting the elapsed days converts each to a fixed day in the past.
DRIFTING_DELTA_COLUMNS = (
    "d4",
    "d6",
    "d7",
    "d8",
    "d10",
    "d11",
    "d12",
    "d13",
    "d14",
    "d15",
)
COMBINED_KEYS = {
    "card1_addr1": ("card1", "addr1"),
    "card1_addr1_email": ("card1", "addr1", "p_emaildomain"),
}
FREQUENCY_COLUMNS = ("addr1", "card1", "card2", "card3", "p_emaildomain")

_FREQUENCY_SUFFIX = "_fe"
_ENCODINGS_SCHEMA = "feature string, category string, encoded double"


def feature_group(column: str) -> str:
    """Return the group of a numbered column (v, c, d, m, card or id), or ``other``."""
    match = re.fullmatch(r"(v|c|d|m|card|id_)\d+", column)
    return match[1].rstrip("_") if match else "other"


@dataclass(frozen=True)
class ColumnSelectionRules:
    """The ranges of v columns to keep, and the missing-rate threshold for non-priority identity columns."""

    v_blocks: tuple[tuple[int, int], ...] = ((95, 137), (279, 321))
    priority_identity: tuple[str, ...] = ("id_23", "id_30", "id_31", "id_33")
    max_missing_rate: float = 0.5

    def v_columns(self) -> list[str]:
        return [
            name
            for first, last in self.v_blocks
            for name in numbered_columns("v", first, last)
        ]

    def keeps(self, column: str, missing_rate: float | None = 0.0) -> bool:
        group = feature_group(column)
        if group == "id" and column not in self.priority_identity:
            return missing_rate is not None and missing_rate < self.max_missing_rate
        return group != "v" or column in self.v_columns()

    def candidates(self, df: DataFrame) -> DataFrame:
        """Drop the columns that are excluded regardless of their values."""
        return df.selectExpr(*filter(self.keeps, df.columns))


def with_combined_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: combined_category(*key_cols) for name, key_cols in COMBINED_KEYS.items()}
    )


def text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def with_derived_columns(df: DataFrame) -> DataFrame:
    """Detrend the day deltas, and add the amount, calendar and combined-key features."""
    amount = finite_or_default("transaction_amt")
    deltas = {
        name: F.col(name) - F.col(ELAPSED) / 86400
        for name in DRIFTING_DELTA_COLUMNS
        if name in df.columns
    }
    amount_features = {
        "cents": F.pmod(amount, F.lit(1.0)),
        "transaction_amt_log": F.log1p(amount),
    }
    return with_combined_keys(
        df.withColumns({**deltas, **amount_features, **calendar_parts(ELAPSED)})
    )


@dataclass(frozen=True)
class WideFeatures:
    """Selected columns, category codes and frequencies, fixed at fit time so new data never changes the encoding."""

    numeric: list[str]
    coded: list[str]
    counted: list[str]
    encodings: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, rules: ColumnSelectionRules = ColumnSelectionRules()
    ) -> WideFeatures:
        """Fit on transactions with their identity columns. Materialize ``df`` first, as it is read several times."""
        missing_rates = _identity_missing_rates(df)
        selected_cols = [
            name for name in df.columns if rules.keeps(name, missing_rates.get(name))
        ]

        derived_df = with_derived_columns(df.selectExpr(*selected_cols))
        text_cols = text_columns(derived_df)
        frequency_cols = [name for name in FREQUENCY_COLUMNS if name in selected_cols]
        numeric_cols = [
            name
            for name in derived_df.columns
            if name not in (ID, ELAPSED, LABEL, *text_cols)
        ]

        category_exprs = _category_expressions(text_cols, frequency_cols)
        counts_df = category_counts(
            derived_df.withColumns(category_exprs),
            list(category_exprs),
            missing_is_category=False,
        )
        lookup_df = build_dictionary(counts_df)
        # -1 is the missing-value sentinel in the source data, so encode it as missing rather than by frequency.
        frequency = F.when(F.col("category") == "-1", MISSING).otherwise(F.col("share"))
        encoded = F.when(F.col("feature").isin(text_cols), F.col("code")).otherwise(
            frequency
        )
        return cls(
            numeric_cols,
            text_cols,
            frequency_cols,
            materialize(lookup_df.select(*ENTRY, encoded.alias("encoded"))),
        )

    @property
    def names(self) -> list[str]:
        return [
            *self.numeric,
            *self.coded,
            *(name + _FREQUENCY_SUFFIX for name in self.counted),
        ]

    def transform(self, df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return the ID, ``keep_cols`` and every feature as a float; missing and unseen values become -1."""
        category_exprs = _category_expressions(self.coded, self.counted)
        features_df = (
            with_derived_columns(df)
            .withColumns(category_exprs)
            .selectExpr(ID, *keep_cols, *self.names)
        )
        encoded_df = encode(features_df, ID, list(category_exprs), self.encodings)
        float_exprs = {
            name: finite_or_default_sql(f"float({name})", MISSING)
            for name in self.names
        }
        return encoded_df.selectExpr(
            ID,
            *keep_cols,
            *(f"float({sql}) AS {name}" for name, sql in float_exprs.items()),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.encodings.write.parquet(f"{folder}/encodings")
        columns = {
            "numeric": self.numeric,
            "coded": self.coded,
            "counted": self.counted,
        }
        files.write_json(spark, f"{folder}/columns.json", columns)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> WideFeatures:
        columns = files.read_json(
            spark, f"{folder}/columns.json", "wide preprocessing state"
        )
        return cls(
            **columns,
            encodings=spark.read.schema(_ENCODINGS_SCHEMA).parquet(
                f"{folder}/encodings"
            ),
        )


def _identity_missing_rates(df: DataFrame) -> dict[str, float | None]:
    identity_types = {
        name: dtype for name, dtype in df.dtypes if feature_group(name) == "id"
    }
    value_exprs = {
        name: f"nanvl({name}, NULL)" if dtype == "double" else name
        for name, dtype in identity_types.items()
    }
    rate_exprs = [
        f"try_divide(count(*) - count({sql}), count(*)) AS {name}"
        for name, sql in value_exprs.items()
    ]
    return df.selectExpr(*rate_exprs).first().asDict() if rate_exprs else {}


def _category_expressions(
    text_cols: Sequence[str], frequency_cols: Sequence[str]
) -> dict[str, Column]:
    """Build each feature's string lookup key. Nulls get their own category code but are not frequency-encoded."""
    frequency_exprs = {
        name + _FREQUENCY_SUFFIX: F.col(name).cast("string") for name in frequency_cols
    }
    return {name: category(name) for name in text_cols} | frequency_exprs
