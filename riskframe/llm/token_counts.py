"""Compute document lengths in flat token files delimited only by an end-of-document token id.

Files are split into blocks that tasks scan independently. A document may start many blocks before its separator, so a
prefix scan over one summary row per block gives each block the offset of the last preceding separator.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.errors import UnusableDataError
from riskframe.llm.frames import estimate_num_partitions
from riskframe.sources import files
from riskframe.sources.workspace import materialize

BLOCK_TOKENS = 1 << 22

# Hadoop URI schemes for which Arrow supports ranged reads, mapped to their Arrow equivalents.
_RANGED_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}
_BLOCKS_PER_TASK = 16


def count_tokens(
    spark: SparkSession,
    path: str,
    separator_id: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
    ranged_reads: bool | None = None,
) -> DataFrame:
    """Return ``(file, document, first_token, n_tokens, terminated)`` for each document in the token files at ``path``.

    Document and token indices are zero-based within each file, and ``n_tokens`` excludes the separator. Two
    consecutive separators produce an empty document. Tokens after a file's last separator form a document with
    ``terminated`` set to false. Empty files and directories produce no rows, and a file that ends mid-token raises
    ``UnusableDataError``.

    With ``ranged_reads`` each task fetches only its own blocks, so file size is unlimited. This is the default on local
    disks, HDFS, S3 and GCS. Otherwise Spark reads each file in full, which limits files to 2 GB.
    """
    token = np.dtype(dtype)
    files_df = (
        spark.read.format("binaryFile")
        .load(files.require_path(spark, path, "token files"))
        .filter("length > 0")
    )
    invalid_path = F.min(F.when(F.col("length") % token.itemsize != 0, F.col("path")))
    n_blocks = F.ceil(F.col("length") / (token.itemsize * block_tokens))
    bad_file, any_file, total_blocks = files_df.agg(
        invalid_path, F.min("path"), F.zeroifnull(F.sum(n_blocks))
    ).first()
    if bad_file:
        raise UnusableDataError(
            f"{bad_file} does not hold a whole number of {token.name} tokens"
        )
    if ranged_reads is None:
        ranged_reads = urlsplit(any_file or "").scheme in _RANGED_SCHEMES

    sized_df = files_df.selectExpr(
        "path AS file", f"length div {token.itemsize} AS size", "content"
    )
    if ranged_reads:
        blocks = sized_df.selectExpr(
            "file", "size", f"explode(sequence(0L, size - 1, {block_tokens})) AS start"
        )
        input_df = blocks.repartition(
            estimate_num_partitions(blocks, total_blocks, _BLOCKS_PER_TASK),
            "file",
            "start",
        )
    else:
        input_df = sized_df

    def find_separators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            for start, tokens in (_read_block if ranged_reads else _split_into_blocks)(
                row, token, block_tokens
            ):
                offsets = start + np.flatnonzero(tokens == separator_id)
                ends = pa.ListArray.from_arrays([0, len(offsets)], offsets)
                yield pa.record_batch(
                    {
                        "file": [row["file"]],
                        "size": [row["size"]],
                        "start": [start],
                        "ends": ends,
                    }
                )

    ends_df = materialize(
        input_df.mapInArrow(
            find_separators, "file string, size long, start long, ends array<long>"
        )
    )
    return _assemble_documents(ends_df, block_tokens)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a scheme-qualified Spark path to an Arrow file system and the path within it."""
    scheme, authority, file_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups("")
    filesystem, root = fs.FileSystem.from_uri(
        f"{_RANGED_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/") + file_path


def _read_block(
    row: pa.StructScalar, token: np.dtype, block_tokens: int
) -> Iterator[tuple[int, np.ndarray]]:
    filesystem, file_path = resolve_arrow_path(row["file"].as_py())
    start = row["start"].as_py()
    n_tokens = min(block_tokens, row["size"].as_py() - start)
    with filesystem.open_input_file(file_path) as source:
        yield start, np.frombuffer(
            source.read_at(n_tokens * token.itemsize, start * token.itemsize), token
        )


def _split_into_blocks(
    row: pa.StructScalar, token: np.dtype, block_tokens: int
) -> Iterator[tuple[int, np.ndarray]]:
    tokens = np.frombuffer(row["content"].as_buffer(), token)
    return (
        (start, tokens[start : start + block_tokens])
        for start in range(0, len(tokens), block_tokens)
    )


def _assemble_documents(ends_df: DataFrame, block_tokens: int) -> DataFrame:
    """Convert each block's separator offsets into document rows.

    The window runs over two summary values per block rather than the full offset arrays.
    """
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = ends_df.selectExpr(
        "file", "start", "size(ends) AS n_ends", "array_max(ends) AS last_end"
    )
    cumulative_df = summaries.select(
        "file",
        "start",
        F.zeroifnull(F.sum("n_ends").over(preceding_window)).alias("documents_before"),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    is_unterminated = (
        f"start + {block_tokens} >= size AND coalesce(array_max(ends), -1) < size - 1"
    )
    blocks = ends_df.join(cumulative_df, ["file", "start"]).withColumn(
        "ends", F.expr(f"if({is_unterminated}, array_append(ends, size), ends)")
    )
    bounds = "transform(ends, (end, at) -> struct(at, coalesce(get(ends, at - 1), end_before) + 1 AS first, end))"
    return blocks.selectExpr(
        "file", "size", "documents_before", f"inline({bounds}) AS (at, first, end)"
    ).selectExpr(
        "file",
        "documents_before + at AS document",
        "first AS first_token",
        "end - first AS n_tokens",
        "end < size AS terminated",
    )
