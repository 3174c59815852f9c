"""Jobs that profile the training tables before model training."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import safe_divide
from riskframe.models.wide_features import (
    ELAPSED,
    ID,
    ColumnSelectionRules,
    feature_group,
)
from riskframe.operators import profile
from riskframe.operators.rows import tagged_union, union_all
from riskframe.sources import files
from riskframe.sources.schemas import CARD_INPUTS
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import (
    create_local_dataframe,
    resolve_output_folder,
    materialize_summary,
)


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, class balance, missing values and time span of both training tables."""
    summaries = {
        "card": profile.summarize_dataset(
            read_table(spark, data_dir, "card_txns"), "row_id", "time_s"
        ),
        "wide": profile.summarize_dataset(
            read_table(spark, data_dir, "wide_train"), ID, ELAPSED
        ),
    }
    return tagged_union("dataset", summaries)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing rate, exact distinct count and type of each v and identity column, ranked within its family."""
    counts = _compute_merged_column_counts(
        spark,
        data_dir,
        profile.distinct_counts,
        lambda name: feature_group(name) in ("v", "id"),
    )
    family = F.regexp_extract("feature", "^[a-z]+", 0)
    return counts.select(
        "feature",
        family.alias("family"),
        "dtype",
        safe_divide(100.0 * F.col("n_missing"), "n_rows").alias("missing_pct"),
        F.col("n_distinct").alias("unique_values"),
        F.row_number()
        .over(Window.partitionBy(family).orderBy("n_missing", "feature"))
        .alias("missing_rank"),
    )


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact missing counts and approximate distinct counts for all transaction and identity columns."""
    counts = _compute_merged_column_counts(
        spark, data_dir, profile.estimated_distinct_counts
    )
    return counts.select(
        "feature", "n_missing", F.col("n_distinct").alias("approx_unique")
    )


def describe_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each card input feature."""
    return profile.describe(read_table(spark, data_dir, "card_txns"), CARD_INPUTS)


def wide_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and approximate quartiles of each double column in the wide training table."""
    train = read_table(spark, data_dir, "wide_train")
    return profile.describe_approximately(
        train, [name for name, dtype in train.dtypes if dtype == "double"]
    )


def wide_column_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: ColumnSelectionRules = ColumnSelectionRules(),
) -> DataFrame:
    """Select the wide columns for the deep model, count them by feature group and save the list."""
    counts = _compute_merged_column_counts(spark, data_dir, profile.present_counts)
    missing_rates = sorted(
        counts.select("feature", safe_divide("n_missing", "n_rows")).collect()
    )
    selection_rows = [
        (name, feature_group(name), rate, rules.keeps(name, rate))
        for name, rate in missing_rates
    ]
    selected_columns = [
        name for name, _, _, is_selected in selection_rows if is_selected
    ]
    files.write_json(
        spark,
        f"{resolve_output_folder(spark, 'column-selection', out_dir)}/kept_columns.json",
        selected_columns,
    )
    selection = create_local_dataframe(
        spark,
        selection_rows,
        "feature string, feature_group string, missing_rate double, kept boolean",
    )
    n_selected_in_group = F.count_if("kept").over(Window.partitionBy("feature_group"))
    return selection.withColumn("kept_in_group", n_selected_in_group.cast("int"))


def narrow_column_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Downcast the wide training table to the smallest numeric types that fit, write it and return those types."""
    train = read_table(spark, data_dir, "wide_train")
    types = materialize_summary(profile.infer_narrowest_types(train))
    downcast_df = profile.cast_columns(
        train, dict(types.select("feature", "narrow_type").collect())
    )
    downcast_df.write.parquet(
        f"{resolve_output_folder(spark, 'narrow-types', out_dir)}/wide_train"
    )
    return types


def _compute_merged_column_counts(
    spark: SparkSession,
    data_dir: str,
    count_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
    column_filter: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Compute column counts for training transactions and their identity data, with ``n_rows`` and ``n_missing``.

    A transaction with no identity row only adds missing values, so each table is counted separately. This avoids
    passing hundreds of transaction columns through a join.
    """
    train = read_table(spark, data_dir, "wide_train")
    identity = (
        read_table(spark, data_dir, "wide_identity")
        .join(train.select(ID), ID, "left_semi")
        .drop(ID)
    )
    counts = union_all(
        count_fn(table, list(filter(column_filter, table.columns)))
        for table in (train, identity)
    )
    counts_with_total = counts.withColumn("n_rows", train.agg(F.count("*")).scalar())
    return counts_with_total.withColumn(
        "n_missing", F.col("n_rows") - F.col("n_present")
    )
