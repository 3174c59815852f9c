"""Load saved logistic models and use them to score requests."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe.models.card_features import CardFeatures
from riskframe.models.linear import LinearModel, Term
from riskframe.sources.schemas import REQUEST_FIELDS
from riskframe.sources.workspace import find_latest_run_folder

TRAINING_JOB = "fast-lane"


@dataclass(frozen=True)
class CardScorer:
    """A logistic model with the preprocessing that derives its 34 card features from the 30 request fields."""

    features: CardFeatures
    model: LinearModel

    @classmethod
    def fit(cls, cards_df: DataFrame, features: CardFeatures) -> CardScorer:
        return cls(
            features, LinearModel.fit(features.derive(cards_df), features.scaler)
        )

    @property
    def terms(self) -> tuple[Term, ...]:
        return self.model.terms

    @property
    def intercept(self) -> float:
        return self.model.intercept

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds`` and ``model_score``."""
        return self.model.score(self.features.derive(df))


CardModel = LinearModel | CardScorer


def load_card_model(spark: SparkSession, folder: str) -> CardModel:
    """Load the model in ``folder``, along with its saved preprocessing if it was fitted on derived features.

    If ``folder`` contains training runs, load from the latest completed run.
    """
    folder = find_latest_run_folder(spark, TRAINING_JOB, folder) or folder
    model = LinearModel.load(spark, folder)
    if all(term.feature in REQUEST_FIELDS for term in model.terms):
        return model
    return CardScorer(CardFeatures.load(spark, folder), model)
