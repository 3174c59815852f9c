"""Test the size, balance and reproducibility of random splits, samples and rollout assignments."""

import math
from collections import Counter

import pandas as pd
import pytest
from riskframe.plans import sampling, tuning
from tests.compare import assert_same_rows
from tests.tables import make_score_log_row, read_rows, write_rows


def assert_proportion_close(count: int, total: int, expected: float):
    assert abs(count / total - expected) <= 5 * math.sqrt(
        expected * (1 - expected) / total
    )


def assert_independent_of_id(sample_ids, population_ids):
    assert_proportion_close(
        sum(row_id < population_ids.median() for row_id in sample_ids),
        len(sample_ids),
        0.5,
    )


def test_stratified_samples_have_exact_sizes_and_are_written_in_random_order(
    spark, small_dir, tmp_path
):
    samples_pdf = sampling.stratified_sample(spark, small_dir, tmp_path).toPandas()
    train_pdf = pd.read_parquet(f"{small_dir}/wide_train.parquet")
    subset_pdf, full_pdf = (
        samples_pdf[samples_pdf.sample_size == size].drop(columns="sample_size")
        for size in (1_000, 100_000)
    )
    assert sorted(full_pdf.transaction_id) == sorted(train_pdf.transaction_id)
    assert (
        subset_pdf.transaction_id.nunique()
        == len(subset_pdf)
        == len(subset_pdf.merge(train_pdf))
        == 1_000
    )
    assert subset_pdf.is_fraud.sum() == 1_000 * train_pdf.is_fraud.sum() // len(
        train_pdf
    )
    assert_independent_of_id(subset_pdf.transaction_id, train_pdf.transaction_id)
    written_pdf = pd.read_parquet(tmp_path / "sample_1000")
    assert list(written_pdf.columns) == list(train_pdf.columns)
    assert_independent_of_id(written_pdf.transaction_id[:200], train_pdf.transaction_id)


def test_uniform_samples_have_exact_sizes(spark, small_dir):
    samples_pdf = sampling.card_row_sample(spark, small_dir).toPandas()
    cards_pdf = pd.read_parquet(f"{small_dir}/card_txns.parquet")
    assert samples_pdf.groupby("sample_size").row_id.agg(
        ["size", "nunique"]
    ).values.tolist() == [[100] * 2, [len(cards_pdf)] * 2]
    assert_independent_of_id(
        samples_pdf.row_id[samples_pdf.sample_size == 100], cards_pdf.row_id
    )


@pytest.mark.parametrize("job", [sampling.stratified_split, sampling.card_row_sample])
def test_sampling_is_independent_of_row_order_and_partitioning(
    spark, tiny_dir, tmp_path, job
):
    repartitioned_dir = write_rows(
        tmp_path, "card_txns", read_rows(tiny_dir, "card_txns")[::-1], parts=4
    )
    assert_same_rows(
        job(spark, repartitioned_dir).collect(), job(spark, tiny_dir).collect()
    )


def test_rollout_stages_match_target_proportions_and_are_stable_with_new_data(
    spark, tmp_path
):
    outcomes = [(0.2, 1), (0.8, 0), (0.5, None), (None, 1)]
    log_rows = [
        make_score_log_row(
            4 * customer_id + i,
            customer_id=customer_id,
            risk_score=score,
            is_fraud=label,
        )
        for customer_id in range(2000)
        for i, (score, label) in enumerate(outcomes)
    ]
    data_dir = write_rows(
        tmp_path,
        "score_log",
        [*log_rows, log_rows[0], make_score_log_row(-1, customer_id=None)],
    )
    assignments = tuning.rollout_assignment(spark, data_dir, tmp_path / "out").collect()
    assert len(assignments) == 2000 and {row[2:] for row in assignments} == {
        (4, 520.0, 10.0)
    }
    stage_counts = Counter(row.first_stage for row in assignments)
    for stage, proportion in {10: 0.1, 50: 0.4, 100: 0.5}.items():
        assert_proportion_close(stage_counts[stage], 2000, proportion)
        assert_proportion_close(
            sum(
                row.first_stage == stage and row.customer_id < 1000
                for row in assignments
            ),
            1000,
            proportion,
        )

    arms = {
        (row.stage, row.arm): row
        for row in spark.read.parquet(f"{tmp_path}/out/stage_outcomes").collect()
    }
    assert (arms[10, "new"].cost, arms[50, "old"].pass_fraud) == (
        10.0 * stage_counts[10],
        stage_counts[100],
    )
    assert (100, "old") not in arms

    updated_assignments = tuning.rollout_assignment(
        spark,
        write_rows(data_dir, "score_log", [make_score_log_row(-2, customer_id=-5)]),
    ).collect()
    assert {row[:2] for row in assignments} < {row[:2] for row in updated_assignments}
