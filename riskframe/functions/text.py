"""String expressions for keys, tokens and labels. Input is never trimmed, case-folded or normalised."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.numeric import ColumnLike, as_column

# Placeholder used when missing values are treated as a separate category.
MISSING_CATEGORY = "nan"

# A decimal number with optional sign and exponent.
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def texts(values: Sequence[str]) -> Column:
    """Build an ``array<string>`` literal in one call. Values are hex-encoded, so they need no SQL escaping."""
    literals = ", ".join(f"X'{value.encode().hex()}'" for value in values)
    return F.expr(f"cast(array({literals}) AS array<string>)")


def category(value: ColumnLike) -> Column:
    return F.coalesce(as_column(value).cast("string"), F.lit(MISSING_CATEGORY))


def combined_category(*values: ColumnLike) -> Column:
    """Concatenate columns into a composite category, such as ``777_315`` for a card and region."""
    return F.concat_ws("_", *map(category, values))


def empty_to_null(text: ColumnLike) -> Column:
    return F.nullif(as_column(text), F.lit(""))


def null_to_empty(text: ColumnLike) -> Column:
    return F.coalesce(text, F.lit(""))


def entity_key(entity_type: ColumnLike, entity_id: ColumnLike) -> Column:
    """Return the entity store key ``type#id``, or null if either part is null."""
    return F.concat(entity_type, F.lit("#"), as_column(entity_id).cast("string"))


def token(identifier: ColumnLike, salt: str) -> Column:
    """Pseudonymise an identifier with a salted SHA-256 hash that is stable across runs."""
    return F.sha2(F.concat(F.lit(salt), as_column(identifier).cast("string")), 256)


def mapped(key: ColumnLike, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up a column in a small static mapping. Unmatched and null keys return ``default``."""
    key = as_column(key)
    case_expr = F.when(F.lit(False), default)
    for map_key, value in mapping.items():
        case_expr = case_expr.when(key == map_key, value)
    return case_expr.otherwise(default)


def series_name(dimensions: ColumnLike) -> Column:
    """Format metric dimensions as sorted, comma-separated ``name=value`` pairs."""
    pairs = F.transform(
        dimensions,
        lambda pair: F.concat(
            null_to_empty(pair["name"]), F.lit("="), null_to_empty(pair["value"])
        ),
    )
    return null_to_empty(F.array_join(F.sort_array(pairs), ","))
