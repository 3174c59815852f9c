"""Apply vectorised kernels to a column in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

CHUNK_SIZE = 1 << 19

_ROW_OVERHEAD = 64
_RESULT_COL = "_annotation"


def text_of(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_SIZE
) -> Iterator[slice]:
    """Yield row slices of about ``chunk_size`` text bytes or list elements. Oversized rows are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    fields = values.flatten() if pa.types.is_struct(values.type) else [values]
    row_sizes = (
        sum(length_fn(field).to_numpy().astype(np.int64) for field in fields)
        + _ROW_OVERHEAD
    )
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // chunk_size, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(values)])
    )


def apply_kernel(
    df: DataFrame,
    input_col: Column,
    kernel: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``kernel`` to chunks of the non-null ``input_col`` and add its outputs as columns, in ``schema`` order.

    Only ``input_col`` is serialised to Python workers, and no shuffle is needed.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch, chunk_size):
                results = zip(kernel(batch[chunk_slice]), arrow_fields, strict=True)
                columns = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    result = F.arrow_udf(process_batches, output_schema).asNondeterministic()(input_col)
    output_cols = {name: F.col(_RESULT_COL)[name] for name in output_schema.names}
    return df.withColumn(_RESULT_COL, result).withColumns(output_cols).drop(_RESULT_COL)
