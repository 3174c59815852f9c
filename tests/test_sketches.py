"""Test that approximate column profiles match exact pandas results within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from riskframe.plans import profiling
from tests.compare import assert_approx_quantile


@pytest.fixture(params=["small_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_tolerance_and_missing_counts_are_exact(
    spark, data_dir
):
    train_pdf, identity_pdf = (
        pd.read_parquet(f"{data_dir}/wide_{name}.parquet")
        for name in ("train", "identity")
    )
    merged_pdf = train_pdf.merge(identity_pdf, on="transaction_id", how="left")
    profile = profiling.column_profile_approx(spark, data_dir).collect()
    assert sorted(row.feature for row in profile) == sorted(merged_pdf.columns)
    for feature, n_missing, estimate in profile:
        assert n_missing == merged_pdf[feature].isna().sum()
        n_distinct = merged_pdf[feature].nunique()
        assert abs(estimate - n_distinct) <= (
            max(0.1 * n_distinct, 2) if n_distinct else 0
        )


def test_quartiles_are_within_rank_error_and_min_max_are_exact(spark, data_dir):
    train_pdf = pd.read_parquet(f"{data_dir}/wide_train.parquet")
    column_stats = profiling.wide_quartiles_approx(spark, data_dir).collect()
    assert len(column_stats) == 371
    for feature, n_values, minimum, *quartiles, maximum in column_stats:
        values = train_pdf[feature][np.isfinite(train_pdf[feature])]
        assert n_values == len(values)
        if values.empty:
            assert [minimum, *quartiles, maximum] == [None] * 5
            continue
        assert (minimum, maximum) == (values.min(), values.max())
        for probability, actual in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert_approx_quantile(values, actual, probability, 0.01)
