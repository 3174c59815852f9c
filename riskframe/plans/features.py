"""Jobs that build model features and the category dictionaries used to encode them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models.card_features import CARD_FEATURES, CardFeatures, with_fixed_bands
from riskframe.models.wide_features import (
    FREQUENCY_COLUMNS,
    ColumnSelectionRules,
    WideFeatures,
    text_columns,
    with_combined_keys,
)
from riskframe.operators.dictionaries import build_dictionary, category_counts, unseen
from riskframe.operators.rows import LABEL
from riskframe.sources.tables import read_table, read_wide
from riskframe.sources.workspace import materialize, resolve_output_folder, write_table


def preprocess_card(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and standardise the card models' 34 features, and save them with the fitted preprocessing state."""
    card_txns = read_table(spark, data_dir, "card_txns")
    folder = resolve_output_folder(spark, "card-features", out_dir)
    CardFeatures.fit(card_txns).save(spark, folder)
    features = CardFeatures.load(spark, folder).transform(card_txns)
    return write_table(
        features.select("row_id", LABEL, *CARD_FEATURES), f"{folder}/features"
    )


def preprocess_wide(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: ColumnSelectionRules = ColumnSelectionRules(),
) -> DataFrame:
    """Build the deep model's all-numeric features for the training transactions; save them and the fitted state."""
    train = materialize(rules.candidates(read_wide(spark, data_dir)))
    folder = resolve_output_folder(spark, "wide-features", out_dir)
    preprocessor = WideFeatures.fit(train, rules)
    preprocessor.save(spark, f"{folder}/preprocessing")
    return write_table(preprocessor.transform(train, LABEL), f"{folder}/features")


def card_band_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day, six-hour period, fixed amount band and log amount of each card transaction."""
    binned = with_fixed_bands(read_table(spark, data_dir, "card_txns"))
    return binned.select(
        "row_id", "hour_of_day", "time_period", "amount_band", "amount_log"
    )


def category_dictionary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the code and frequency of each category of every string feature, including composite keys."""
    dictionary = build_dictionary(_load_category_counts(spark, data_dir, "train"))
    return write_table(
        dictionary,
        f"{resolve_output_folder(spark, 'dictionaries', out_dir)}/category_dictionary",
    )


def frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each region, card, issuer and e-mail domain among non-null training values."""
    train = read_table(spark, data_dir, "wide_train")
    counts = category_counts(train, FREQUENCY_COLUMNS, missing_is_category=False)
    non_null_counts = F.create_map(
        *(expr for name in FREQUENCY_COLUMNS for expr in (F.lit(name), F.count(name)))
    )
    return counts.withColumn(
        "share", F.col("n_rows") / train.agg(non_null_counts).scalar()[F.col("feature")]
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test-set categories absent from the training set, with their share of test transactions."""
    unseen_counts = unseen(
        _load_category_counts(spark, data_dir, "test"),
        _load_category_counts(spark, data_dir, "train"),
    )
    n_transactions = read_table(spark, data_dir, "wide_test").agg(F.count("*")).scalar()
    return unseen_counts.withColumn("share", F.col("n_rows") / n_transactions)


def _load_category_counts(
    spark: SparkSession, data_dir: str, split_name: str
) -> DataFrame:
    transactions = with_combined_keys(read_wide(spark, data_dir, split_name))
    return category_counts(transactions, text_columns(transactions))
