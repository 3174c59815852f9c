"""Jobs that split and sample the training tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.temporal import calendar_parts
from riskframe.models.wide_features import ELAPSED, ID
from riskframe.operators import sampling
from riskframe.operators.rows import LABEL, tagged_union
from riskframe.operators.sampling import SEED
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import (
    resolve_output_folder,
    collect_records,
    write_report,
    write_table,
)


def stratified_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write card transactions as train, validation and test splits (70/10/20), stratified by fraud label."""
    output_folder = resolve_output_folder(spark, "card-split", out_dir)
    splits_df = sampling.stratified_split(
        read_table(spark, data_dir, "card_txns"), "row_id", seed=seed
    )
    written_df = write_table(
        splits_df, f"{output_folder}/card_sets", partition_by="split"
    )
    split_stats = written_df.groupBy("split").agg(
        F.count("*").alias("n_rows"), F.avg(LABEL).alias("fraud_rate")
    )
    write_report(spark, output_folder, "split", {"sets": collect_records(split_stats)})
    return written_df.select("row_id", LABEL, "split")


def stratified_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sizes: Sequence[int] = (1_000, 100_000),
    seed: int = SEED,
) -> DataFrame:
    """Write shuffled development samples of wide transactions, stratified by fraud label."""
    output_folder = resolve_output_folder(spark, "wide-samples", out_dir)
    df = read_table(spark, data_dir, "wide_train")
    samples = {}
    filters = sampling.stratified_samples(df, ID, sizes, seed)
    # Each sample is a subset of the next larger one, so only the largest has to scan the wide table.
    for size in sorted(filters, reverse=True):
        df = write_table(
            sampling.shuffled(df.filter(filters[size]), ID, seed),
            f"{output_folder}/sample_{size}",
        )
        samples[size] = df.select(ID, LABEL, ELAPSED)
    return tagged_union("sample_size", samples)


def card_row_sample(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (100, 10_000),
    seed: int = SEED,
) -> DataFrame:
    """Return uniform samples of card transactions for quick model explanations and smoke tests."""
    card_txns = read_table(spark, data_dir, "card_txns").select(
        "row_id", "time_s", "amount", LABEL
    )
    filters = sampling.uniform_samples(card_txns, "row_id", sizes, seed)
    return tagged_union(
        "sample_size",
        {size: card_txns.filter(is_sampled) for size, is_sampled in filters.items()},
    )


def month_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Deal whole months of wide transactions into balanced cross-validation folds."""
    txn_months = read_table(spark, data_dir, "wide_train").select(
        ID, calendar_parts(ELAPSED)["dt_m"].alias("dt_m")
    )
    return sampling.group_folds(txn_months, "dt_m", folds)
