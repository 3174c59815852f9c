"""The 34 features of the real-time card models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import bin_index, finite_or_default
from riskframe.functions.temporal import elapsed_hours, hour_of_day, quarter_of_day
from riskframe.models.scaler import Scaler
from riskframe.operators.quantiles import collect_quantiles
from riskframe.sources import files
from riskframe.sources.schemas import CARD_INPUTS

CARD_FEATURES = [*CARD_INPUTS, "hour_index", "time_period", "amount_log", "amount_bin"]

STATE_FILE = "preprocessing.json"

AMOUNT_BINS = 10
# Upper bounds of the fixed amount bands; the last band is unbounded.
AMOUNT_BAND_EDGES = (50.0, 100.0, 300.0)


@dataclass(frozen=True)
class CardFeatures:
    """Amount deciles and scaling, fitted once so that new data is encoded exactly like the training data."""

    amount_edges: list[float]
    scaler: Scaler

    @classmethod
    def fit(cls, cards_df: DataFrame) -> CardFeatures:
        deciles = collect_quantiles(
            cards_df, "amount", [step / AMOUNT_BINS for step in range(AMOUNT_BINS + 1)]
        )
        edges = sorted({edge for edge in deciles if edge is not None})
        return cls(edges, Scaler.fit(_derive_features(cards_df, edges), CARD_FEATURES))

    def derive(self, cards_df: DataFrame) -> DataFrame:
        """Add the four time and amount features, unscaled."""
        return _derive_features(cards_df, self.amount_edges)

    def transform(self, cards_df: DataFrame) -> DataFrame:
        """Derive and standardise all features; other columns pass through."""
        return self.scaler.apply(self.derive(cards_df))

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/{STATE_FILE}", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CardFeatures:
        state = files.read_json(
            spark, f"{folder}/{STATE_FILE}", "card preprocessing state"
        )
        return cls(state["amount_edges"], Scaler(**state["scaler"]))


def with_fixed_bands(cards_df: DataFrame) -> DataFrame:
    """Add time and amount bands that need no fitting."""
    amount = finite_or_default("amount")
    return cards_df.withColumn("hour_of_day", hour_of_day("time_s")).withColumns(
        {
            "time_period": quarter_of_day("hour_of_day"),
            "amount_band": F.when(
                amount > 0, bin_index("amount", AMOUNT_BAND_EDGES, right_closed=True)
            ),
            "amount_log": F.log1p(amount),
        }
    )


def _derive_features(cards_df: DataFrame, amount_edges: Sequence[float]) -> DataFrame:
    with_hour_df = cards_df.withColumn("hour_index", elapsed_hours("time_s"))
    return with_hour_df.withColumn(
        "time_period", F.pmod("hour_index", F.lit(24.0))
    ).withColumns(
        {
            "time_period": F.coalesce(quarter_of_day("time_period"), F.lit(-1)),
            "amount_log": F.log1p(finite_or_default("amount")),
            "amount_bin": bin_index("amount", amount_edges[1:], right_closed=True),
        }
    )
