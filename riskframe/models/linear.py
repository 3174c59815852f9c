"""Logistic regression fitted with Spark ML, stored as a weights table and scored as a SQL expression."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import MissingInputError, UnusableDataError
from riskframe.functions.numeric import double_sql, finite_or_default_sql, sigmoid
from riskframe.models.scaler import Scaler
from riskframe.operators.rows import LABEL, labelled
from riskframe.sources.schemas import REQUEST_FIELDS, TABLE_SCHEMAS
from riskframe.sources.tables import read_table
from riskframe.sources.workspace import create_local_dataframe

INTERCEPT = "intercept"
WEIGHTS_TABLE = "model_weights"

# Reason codes assigned to features when a model is fitted.
REASON_CODES = {
    **{f"V{number}": f"pattern_anomaly_v{number}" for number in range(1, 29)},
    **{f"V{number}": f"pattern_behavioral_v{number}" for number in (4, 10, 11, 12, 14)},
    "V17": "pattern_velocity_v17",
    "Time": "time_sequence_anomaly",
    "Amount": "amount_high",
    "hour_index": "time_unusual",
    "amount_log": "amount_unusual",
}

# Scale terms down before summing so huge inputs cannot overflow into inf - inf. A power of two preserves precision.
_OVERFLOW_SCALE = 2.0**-64


@dataclass(frozen=True)
class Term:
    """One row of the weights table."""

    feature: str
    feature_no: int
    feature_mean: float
    feature_scale: float
    weight: float
    reason_code: str | None = None

    @property
    def code(self) -> str:
        return (
            f"pattern_{self.feature.lower()}"
            if self.reason_code is None
            else self.reason_code
        )

    def standardised(self) -> Column:
        """Return the standardised feature value, replacing null or non-finite inputs with 0 before scaling."""
        return F.expr(f"{self.centred_sql()} * {double_sql(1 / self.feature_scale)}")

    def centred_sql(self) -> str:
        value_sql = finite_or_default_sql(
            REQUEST_FIELDS.get(self.feature, self.feature), 0.0
        )
        return f"({value_sql} - {double_sql(self.feature_mean)})"


@dataclass(frozen=True)
class LinearModel:
    """Model weights and scaling parameters. Features are matched to columns by name, never by position."""

    terms: tuple[Term, ...]
    intercept: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        scaler: Scaler,
        inverse_penalty: float = 0.01,
        max_iterations: int = 1000,
    ) -> LinearModel:
        """Fit an L2-regularised logistic regression with balanced class weights.

        The objective is half the sum of squared weights plus ``inverse_penalty`` times the weighted logistic loss.
        """
        df = labelled(df)
        n_rows, n_fraud = df.agg(F.count("*"), F.count_if(F.col(LABEL) == 1)).first()
        if not 0 < n_fraud < n_rows:
            raise UnusableDataError(
                f"a logistic model needs both classes, but {n_fraud} of {n_rows} rows are frauds"
            )
        train_df = scaler.apply(df).select(
            F.col(LABEL).alias("label"),
            F.when(F.col(LABEL) == 1, n_rows / 2 / n_fraud)
            .otherwise(n_rows / 2 / (n_rows - n_fraud))
            .alias("weight"),
            array_to_vector(F.array(*scaler.columns)).alias("features"),
        )
        # Spark averages the loss over the row weights, which sum to n_rows.
        lr_model = LogisticRegression(
            weightCol="weight",
            regParam=1 / (inverse_penalty * n_rows),
            standardization=False,
            maxIter=max_iterations,
        ).fit(train_df)
        field_by_column = {column: field for field, column in REQUEST_FIELDS.items()}
        names = [field_by_column.get(column, column) for column in scaler.columns]
        term_values = zip(
            names,
            scaler.means,
            scaler.scales,
            lr_model.coefficients.toArray().tolist(),
            strict=True,
        )
        terms = [
            Term(name, i, *params, REASON_CODES.get(name))
            for i, (name, *params) in enumerate(term_values)
        ]
        return cls(tuple(terms), lr_model.intercept)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``log_odds`` and ``model_score``."""
        slopes = {
            term: _OVERFLOW_SCALE * term.weight / term.feature_scale
            for term in self.terms
        }
        term_exprs = [
            f"{term.centred_sql()} * {double_sql(slope)}"
            for term, slope in slopes.items()
        ]
        log_odds = F.expr(
            f"({' + '.join(term_exprs)}) / {double_sql(_OVERFLOW_SCALE)} + {double_sql(self.intercept)}"
        )
        return df.withColumn("log_odds", log_odds).withColumn(
            "model_score", sigmoid("log_odds")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        intercept = Term(
            INTERCEPT,
            max(term.feature_no for term in self.terms) + 1,
            0.0,
            1.0,
            self.intercept,
        )
        return create_local_dataframe(
            spark, map(astuple, (*self.terms, intercept)), TABLE_SCHEMAS[WEIGHTS_TABLE]
        )

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> LinearModel:
        terms = {row.feature: Term(**row.asDict()) for row in weights_df.collect()}
        intercept = terms.pop(INTERCEPT, None)
        if intercept is None or not terms:
            raise MissingInputError(
                f"{WEIGHTS_TABLE} holds no model: it needs feature rows and an {INTERCEPT} row"
            )
        return cls(
            tuple(sorted(terms.values(), key=lambda term: term.feature_no)),
            intercept.weight,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the weights table to ``folder`` in the format used for scoring."""
        self.to_table(spark).coalesce(1).write.parquet(
            f"{folder}/{WEIGHTS_TABLE}.parquet"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        return cls.from_table(read_table(spark, folder, WEIGHTS_TABLE))
