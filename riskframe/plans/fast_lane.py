"""Training jobs for the fast lane: the logistic and boosted models that score card transactions in real time."""

from __future__ import annotations

from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.models.boosted import CARD_BOOSTING, BoostedModel, Boosting, packed
from riskframe.models.card_features import CARD_FEATURES, CardFeatures
from riskframe.models.card_scorer import TRAINING_JOB, CardScorer
from riskframe.models.linear import WEIGHTS_TABLE, LinearModel
from riskframe.models.scaler import Scaler
from riskframe.operators import ranking, sampling
from riskframe.operators.rows import LABEL, SCORE, labelled, tagged_union, union_all
from riskframe.plans.evaluation import fold_report
from riskframe.session import run_concurrently, session_settings
from riskframe.sources import files
from riskframe.sources.schemas import CARD_INPUTS
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import (
    RUN_REPORT,
    create_local_dataframe,
    materialize,
    new_run_folder,
    resolve_output_folder,
    materialize_summary,
    collect_records,
    write_report,
    write_table,
)

JOB = TRAINING_JOB
ID = "row_id"

# Target metrics for a card model: AUC, and recall at a 1% false-positive rate.
TARGET_AUC, TARGET_RECALL = 0.95, 0.70

# Whole-stage codegen for all card features produces a method over the JVM's 8,000-byte JIT limit, so it runs
# interpreted. This setting makes Spark fall back to several smaller methods for such a stage.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def train_fast_lane(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: Boosting = CARD_BOOSTING,
) -> DataFrame:
    """Train, evaluate and save both card models in a new run folder within ``out_dir``."""
    return train_card_models(
        read_table(spark, data_dir, "card_txns"),
        new_run_folder(spark, JOB, out_dir),
        boosting,
    )


def train_card_models(
    card_txns: DataFrame, run_folder: str, boosting: Boosting = CARD_BOOSTING
) -> DataFrame:
    """Write preprocessing state, models, scores, curves and a report; return the figures per model and split."""
    spark = card_txns.sparkSession
    with session_settings(spark, _CODEGEN_SETTINGS):
        split, features = _split_and_fit_features(card_txns, run_folder)
        logistic_task = partial(_fit_and_score_logistic, split, features, run_folder)
        boosted_task = partial(
            _fit_and_score_boosted, split, features, boosting, run_folder
        )
        logistic_scores, boosted_scores = run_concurrently(
            spark, logistic_task, boosted_task
        )
        combined_scores = tagged_union(
            "model", {"logistic": logistic_scores, "boosted": boosted_scores}
        ).withColumnRenamed("score", SCORE)
        scores = write_table(combined_scores, f"{run_folder}/scores")
    group_columns = ["model", "split"]
    curves = write_table(
        ranking.compute_roc_pr_curve(scores, group_columns), f"{run_folder}/curves"
    )
    meets_targets = (F.col("auc") >= TARGET_AUC) & (F.col("recall") >= TARGET_RECALL)
    metrics = materialize_summary(
        ranking.summarize_curve(
            curves, group_columns, may_flag_nothing=False
        ).withColumn("meets_targets", meets_targets)
    )
    report = {
        "targets": {"auc": TARGET_AUC, "recall": TARGET_RECALL},
        "results": collect_records(metrics),
    }
    files.write_json(spark, f"{run_folder}/{RUN_REPORT}", report)
    return metrics.select(
        *group_columns,
        "n_rows",
        "n_fraud",
        "auc",
        "recall",
        "threshold",
        "meets_targets",
    )


def fit_logistic_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    inverse_penalty: float = 0.01,
) -> DataFrame:
    """Fit the class-balanced logistic model on the 30 request fields and save its weights table for scoring."""
    card_txns = labelled(read_table(spark, data_dir, "card_txns"))
    folder = resolve_output_folder(spark, "logistic-model", out_dir)
    LinearModel.fit(
        card_txns, Scaler.fit(card_txns, CARD_INPUTS), inverse_penalty
    ).save(spark, folder)
    return read_table(spark, folder, WEIGHTS_TABLE).select(
        "feature", "feature_mean", "feature_scale", "weight"
    )


def cross_validate_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 5
) -> DataFrame:
    """Compute out-of-fold logistic scores with stratified k-fold cross-validation and report the AUC per fold."""
    card_txns = sampling.stratified_folds(
        read_table(spark, data_dir, "card_txns"), ID, folds
    )

    def fit_and_score_fold(fold: int) -> DataFrame:
        train = card_txns.filter(F.col("fold") != fold)
        scored = CardScorer.fit(train, CardFeatures.fit(train)).score(
            card_txns.filter(F.col("fold") == fold)
        )
        return scored.select(ID, LABEL, "fold", F.col("model_score").alias("oof_score"))

    fold_scores = run_concurrently(
        spark, *(partial(fit_and_score_fold, fold) for fold in range(1, folds + 1))
    )
    folder = resolve_output_folder(spark, "logistic-validation", out_dir)
    scores = write_table(union_all(fold_scores), f"{folder}/oof_scores")
    write_report(spark, folder, "cross-validation", fold_report(scores))
    return scores


def fit_boosted_card_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: Boosting = CARD_BOOSTING,
) -> DataFrame:
    """Train and save the boosted card model with early stopping, and score every labelled transaction."""
    folder = resolve_output_folder(spark, "boosted-card-model", out_dir)
    with session_settings(spark, _CODEGEN_SETTINGS):
        split, features = _split_and_fit_features(
            read_table(spark, data_dir, "card_txns"), folder
        )
        return write_table(
            _fit_and_score_boosted(split, features, boosting, folder),
            f"{folder}/scores",
        )


def early_stopping_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: Boosting = CARD_BOOSTING,
) -> DataFrame:
    """Train and save the boosted card model, and return its early-stopping history, one row per boosting round.

    Each round has its training and validation AUC. Only the best round also has the saved model's test AUC, so that
    the test set cannot leak into model selection.
    """
    folder = resolve_output_folder(spark, "early-stopping", out_dir)
    with session_settings(spark, _CODEGEN_SETTINGS):
        split, features = _split_and_fit_features(
            read_table(spark, data_dir, "card_txns"), folder
        )
        _, examples = _fit_boosted(
            split, features, boosting, folder, measure_training=True
        )
        model = BoostedModel.load(spark, f"{folder}/boosted")
        (test_auc,) = ranking.auc(
            materialize(model.score(examples.filter("split = 'test'"), SCORE))
        ).first()
    history = create_local_dataframe(
        spark,
        map(astuple, model.history),
        "round_no int, train_auc double, val_auc double",
    )
    is_best = F.col("round_no") == model.n_trees
    return history.withColumns(
        {
            "is_best": is_best,
            "test_auc": F.when(is_best, F.lit(test_auc).cast("double")),
        }
    )


def _split_and_fit_features(
    card_txns: DataFrame, folder: str
) -> tuple[DataFrame, CardFeatures]:
    split = sampling.stratified_split(card_txns, ID)
    features = CardFeatures.fit(split.filter("split = 'train'"))
    features.save(card_txns.sparkSession, folder)
    return split, features


def _fit_and_score_logistic(
    split: DataFrame, features: CardFeatures, folder: str
) -> DataFrame:
    scorer = CardScorer.fit(split.filter("split = 'train'"), features)
    scorer.model.save(split.sparkSession, folder)
    return scorer.score(split).select(
        ID, LABEL, "split", F.col("model_score").alias("score")
    )


def _fit_boosted(
    split: DataFrame,
    features: CardFeatures,
    boosting: Boosting,
    folder: str,
    measure_training: bool = False,
) -> tuple[BoostedModel, DataFrame]:
    examples = packed(features.transform(split), CARD_FEATURES, ID, LABEL, "split")
    train_val = examples.filter("split != 'test'")
    is_validation = F.col("split") == "val"
    model = BoostedModel.fit_with_early_stop(
        train_val, ID, CARD_FEATURES, boosting, is_validation, measure_training
    )
    model.save(split.sparkSession, f"{folder}/boosted")
    return model, examples


def _fit_and_score_boosted(
    split: DataFrame, features: CardFeatures, boosting: Boosting, folder: str
) -> DataFrame:
    model, examples = _fit_boosted(split, features, boosting, folder)
    return model.score(examples)
