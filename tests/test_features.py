"""Fitted preprocessing state: checked against pandas, and unchanged by a reload or by new data."""

import numpy as np
import pandas as pd
import pytest

from riskframe.models.card_features import CardFeatures
from riskframe.models.wide_features import (
    DRIFTING_DELTA_COLUMNS,
    FREQUENCY_COLUMNS,
    WideFeatures,
)
from riskframe.plans import features, profiling
from riskframe.sources.tables import read_table, read_wide
from tests.compare import assert_same_rows
from tests.tables import write_rows


def load_merged_transactions(data_dir, split: str) -> pd.DataFrame:
    transactions_pdf, identity_pdf = (
        pd.read_parquet(f"{data_dir}/wide_{name}.parquet")
        for name in (split, "identity")
    )
    pdf = (
        transactions_pdf.merge(identity_pdf, on="transaction_id", how="left")
        .set_index("transaction_id")
        .sort_index()
    )
    card, region = (
        pdf[name].map(lambda x: "nan" if pd.isna(x) else str(int(x)))
        for name in ("card1", "addr1")
    )
    return pdf.assign(
        card1_addr1=card + "_" + region,
        card1_addr1_email=card + "_" + region + "_" + pdf.p_emaildomain.fillna("nan"),
    )


def compute_reference_features(
    pdf: pd.DataFrame, train_pdf: pd.DataFrame, selected_columns: list[str]
) -> pd.DataFrame:
    timestamp = pd.to_datetime(pdf.transaction_dt, unit="s", origin="2017-11-30").dt
    amount = pdf.transaction_amt.where(np.isfinite(pdf.transaction_amt))
    columns = {
        "cents": amount % 1,
        "transaction_amt_log": np.log1p(amount.where(amount > -1)),
        "dt_m": timestamp.month + 12 * (timestamp.year - 2017),
        "dt_w": timestamp.isocalendar().week + 52 * (timestamp.year - 2017),
        "dt_d": timestamp.dayofyear + 365 * (timestamp.year - 2017),
        "dt_hour": timestamp.hour,
        "dt_day_week": timestamp.weekday,
        "dt_day": timestamp.day,
    }
    for name in {*selected_columns, "card1_addr1", "card1_addr1_email"} - {
        "transaction_id",
        "transaction_dt",
        "is_fraud",
    }:
        if train_pdf[name].dtype == object:
            codes = {
                category: code
                for code, category in enumerate(
                    sorted(set(train_pdf[name].fillna("nan")))
                )
            }
            columns[name] = pdf[name].fillna("nan").map(codes)
        else:
            columns[name] = pdf[name] - (
                pdf.transaction_dt / 86400 if name in DRIFTING_DELTA_COLUMNS else 0
            )
    for name in FREQUENCY_COLUMNS:
        columns[f"{name}_fe"] = (
            pdf[name]
            .map(train_pdf.groupby(name).size() / train_pdf[name].count())
            .where(pdf[name] != -1)
        )
    features_pdf = pd.DataFrame(columns).astype("float32")
    return features_pdf.where(np.isfinite(features_pdf), -1)


def assert_same_features(actual_df, expected_pdf: pd.DataFrame):
    actual_pdf = (
        actual_df.drop("is_fraud").toPandas().set_index("transaction_id").sort_index()
    )
    pd.testing.assert_frame_equal(actual_pdf, expected_pdf, check_like=True)


@pytest.mark.parametrize(
    ("session", "folder"),
    [
        ("spark", "small_dir"),
        ("strained_spark", "small_dir"),
        ("strained_spark", "hostile_dir"),
    ],
)
def test_wide_features_match_reference_on_train_and_test_data(
    request, tmp_path, session, folder
):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(folder)
    selected_columns = [
        row.feature
        for row in profiling.wide_column_selection(spark, data_dir)
        .where("kept")
        .collect()
    ]
    train_pdf = load_merged_transactions(data_dir, "train")
    assert_same_features(
        features.preprocess_wide(spark, data_dir, tmp_path),
        compute_reference_features(train_pdf, train_pdf, selected_columns),
    )

    expected_pdf = compute_reference_features(
        load_merged_transactions(data_dir, "test"), train_pdf, selected_columns
    )
    assert (expected_pdf.card1_addr1_email == -1).any()
    preprocessor = WideFeatures.load(spark, f"{tmp_path}/preprocessing")
    assert_same_features(
        preprocessor.transform(read_wide(spark, data_dir, "test")), expected_pdf
    )


def test_reloaded_card_features_transform_subset_consistently(
    spark, tiny_dir, tmp_path
):
    features_df = features.preprocess_card(spark, tiny_dir, tmp_path)
    subset_df = read_table(spark, tiny_dir, "card_txns").where("row_id < 10")
    actual_df = CardFeatures.load(spark, str(tmp_path)).transform(subset_df)
    assert_same_rows(
        actual_df.select(*features_df.columns).collect(),
        features_df.where("row_id < 10").collect(),
    )


def test_decile_edges_are_deduplicated_and_constant_features_scale_to_zero(
    spark, tmp_path
):
    amounts = [1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]
    rows = [
        {"row_id": row_id, "amount": float(amount), "v1": 0.1}
        for row_id, amount in enumerate(amounts)
    ]
    cards_df = read_table(spark, write_rows(tmp_path, "card_txns", rows), "card_txns")
    preprocessor = CardFeatures.fit(cards_df)
    bins = [
        row.amount_bin
        for row in preprocessor.derive(cards_df).orderBy("row_id").collect()
    ]
    assert bins == [0, 0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 8]
    assert {
        (row.v1, row.time_period) for row in preprocessor.transform(cards_df).collect()
    } == {(0.0, 0.0)}
