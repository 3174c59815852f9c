"""Tests for table readers, sinks and the shared workspace folder."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from riskframe.errors import MissingInputError, UnusableDataError
from riskframe.sources import files, workspace
from riskframe.sources.sinks import REMOVED, AppendTable, KeyedTable
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import create_local_dataframe
from tests.compare import assert_same_rows

KEY_VALUE_SCHEMA = "key string, value int"


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="card_txns not found"):
        read_table(spark, str(tmp_path), "card_txns")


@pytest.mark.parametrize("table", ["wide_test", "wide_identity", "card_txns"])
def test_csv_with_source_headers_matches_parquet_table(
    spark, tiny_dir, tmp_path, table
):
    headers = {
        "transaction_id": "TransactionID",
        "device_info": "DeviceInfo",
        "id_01": "id-01",
        "v1": "V1",
    }
    headers |= {"time_s": "Time", "is_fraud": "Class"}
    export_pdf = pd.read_parquet(f"{tiny_dir}/{table}.parquet").rename(columns=headers)
    export_pdf[export_pdf.columns[::-1]].to_csv(tmp_path / f"{table}.csv", index=False)
    # CSV represents null, NaN and the empty string as the same empty field.
    parquet_rows = read_table(spark, tiny_dir, table).collect()
    expected = [
        tuple(None if value == "" or value != value else value for value in row)
        for row in parquet_rows
    ]
    assert_same_rows(read_table(spark, str(tmp_path), table).collect(), expected)


def test_csv_missing_schema_column_is_rejected(spark, tmp_path):
    (tmp_path / "baseline_scores.csv").write_text("row_id,is_fraud\n1,0\n")
    with pytest.raises(UnusableDataError, match="risk_score"):
        read_table(spark, str(tmp_path), "baseline_scores")


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().collect() == []
    with pytest.raises(Exception, match="disk full"):
        table.append(
            spark.range(2).selectExpr(
                "'x' AS key", "if(id = 1, raise_error('disk full'), 0) AS value"
            ),
            0,
        )
    for value in (1, 2):
        table.append(create_local_dataframe(spark, [("a", value)], KEY_VALUE_SCHEMA), 0)
    table.append_new(
        create_local_dataframe(spark, [("a", 3), ("b", 4)], KEY_VALUE_SCHEMA), ["key"]
    )
    assert sorted(spark.read.parquet(str(tmp_path)).collect()) == [
        ("a", 1, 0),
        ("b", 4, 1),
    ]


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 2), ("c", 2)],
        [("b", None)],
        [("d", 4)],
        [("b", 5), ("c", None)],
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        table.upsert(
            create_local_dataframe(spark, changes, KEY_VALUE_SCHEMA).withColumn(
                REMOVED, F.col("value").isNull()
            ),
            batch_id,
        )
        expected = {
            key: value
            for key, value in (expected | dict(changes)).items()
            if value is not None
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert table.snapshots.batches() == [1, 3]


def test_existing_outputs_are_never_overwritten(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        workspace.write_table(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        files.write_json(spark, str(tmp_path / "precious.txt"), {})
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = workspace.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_find_latest_run_folder_returns_latest_completed_run(spark, tmp_path):
    assert workspace.find_latest_run_folder(spark, "training", str(tmp_path)) is None
    older_run, newer_run, incomplete_run = (
        workspace.new_run_folder(spark, "training", str(tmp_path)) for _ in range(3)
    )
    for folder in (older_run, newer_run):
        files.write_json(
            spark, f"{folder}/{workspace.RUN_REPORT}", {"auc": float("nan")}
        )
    Path(incomplete_run).mkdir()
    assert (
        workspace.find_latest_run_folder(spark, "training", str(tmp_path)) == newer_run
    )
    assert files.read_json(spark, f"{newer_run}/{workspace.RUN_REPORT}") == {
        "auc": None
    }
