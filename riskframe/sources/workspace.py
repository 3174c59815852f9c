"""Helpers for locating and writing job outputs and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.sources import files

RUN_REPORT = "results.json"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session, whose executor shares the machine, may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="riskframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_folder(
    spark: SparkSession, job_name: str, parent_dir: str | None = None
) -> str:
    """Return a unique directory path for one run of a job. Paths sort by start time."""
    started_at = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    return f"{parent_dir or get_shared_folder(spark) + '/riskframe'}/{job_name}-{started_at}-{uuid.uuid4().hex[:8]}"


def find_latest_run_folder(
    spark: SparkSession, job_name: str, parent_dir: str
) -> str | None:
    """Return the directory of the job's latest completed run, or None. The report, written last, marks completion."""
    for name in reversed(files.list_names(spark, parent_dir)):
        if name.startswith(f"{job_name}-") and files.exists(
            spark, f"{parent_dir}/{name}/{RUN_REPORT}"
        ):
            return f"{parent_dir}/{name}"
    return None


def resolve_output_folder(
    spark: SparkSession, job_name: str, out_dir: str | None
) -> str:
    """Return ``out_dir`` if provided, otherwise a new run directory path."""
    return str(out_dir) if out_dir else new_run_folder(spark, job_name)


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Fails if the table already exists."""
    rows.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def write_report(spark: SparkSession, out_dir: str, name: str, report: dict) -> str:
    """Write ``<out_dir>/reports/<name>-<time>-<id>.json`` and return its path. Earlier reports are preserved."""
    path = new_run_folder(spark, name, f"{out_dir}/reports") + ".json"
    files.write_json(
        spark, path, {"generated_at": datetime.now(UTC).isoformat(), **report}
    )
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory, so repeated reads do not recompute them.

    Unlike caching, this survives executor loss, truncates the lineage and lets each reader prune columns.
    """
    spark = rows.sparkSession
    return write_table(
        rows,
        f"{files.make_scratch_folder(spark, new_run_folder(spark, 'scratch'))}/rows",
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a fixed-size summary on the driver, so reporting and returning it do not rescan the input."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame. Using Arrow embeds the rows in the query plan, so no Python worker is started."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_records(summary_df: DataFrame) -> list[dict]:
    """Collect a fixed-size summary as a list of dictionaries for a JSON report."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]
