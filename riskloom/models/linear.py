"""Scoring and feature attribution for a fitted logistic regression model, using only Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import array, to_named_columns, number
from riskloom.operators.calibration import sigmoid
from riskloom.operators.preprocessing import TERM, Preprocessor
from riskloom.operators.reshape import union_by_name
from riskloom.sources import files
from riskloom.sources.tables import create_local_table


@dataclass(frozen=True)
class LinearModel:
    """Logistic model with ``slopes`` for standardized numeric features and a ``coefficient`` per preprocessor level."""

    preprocessor: Preprocessor
    intercept: float
    slopes: dict[str, float]

    kind = "linear"

    @property
    def features(self) -> list[str]:
        """Names of the model's input features."""
        return [*self.slopes, *self.preprocessor.textual]

    input_names = features

    def _terms(self) -> list[str]:
        numeric_terms = [
            f"{number(slope)} * {self.preprocessor.scaled(name)}"
            for name, slope in self.slopes.items()
        ]
        return numeric_terms + [
            f"coalesce({name}_coefficient, 0D)" for name in self.preprocessor.textual
        ]

    def _adding(self, features_df: DataFrame, **exprs: str) -> DataFrame:
        joined = self.preprocessor.look_up(features_df, "coefficient")
        return joined.withColumns(to_named_columns(**exprs)).drop(
            *(f"{c}_coefficient" for c in self.preprocessor.textual)
        )

    def with_raw_pd(self, features_df: DataFrame) -> DataFrame:
        """Add ``raw_pd``, the uncalibrated probability of default."""
        return self._adding(
            features_df,
            raw_pd=sigmoid(" + ".join([number(self.intercept), *self._terms()])),
        )

    def with_contributions(self, features_df: DataFrame) -> DataFrame:
        """Add ``contributions``: Shapley values, computed as each feature's term minus its training mean."""
        imputed_count = F.lit(0)
        for name, stats in self.preprocessor.textual.items():
            imputed_count = F.when(
                (F.col("feature") == name) & (F.col("level") == stats.fill),
                stats.null_count,
            ).otherwise(imputed_count)
        levels = self.preprocessor.levels.withColumn("n", F.col("n") + imputed_count)
        means = dict(
            levels.groupBy("feature")
            .agg(F.expr("sum(n * coefficient) / sum(n)"))
            .collect()
        )
        centered_terms = (
            f"{term} - {number(means.get(name, 0))}"
            for name, term in zip(self.features, self._terms())
        )
        return self._adding(features_df, contributions=array(centered_terms))

    def coefficients(self) -> DataFrame:
        """Return the coefficient, odds ratio and risk direction for the intercept, numeric features and levels."""
        levels = self.preprocessor.levels
        numeric_terms = [("intercept", self.intercept), *self.slopes.items()]
        numeric_terms = create_local_table(
            levels.sparkSession, numeric_terms, "term string, coefficient double"
        )
        terms = union_by_name([numeric_terms, levels.selectExpr(TERM, "coefficient")])
        return terms.selectExpr(
            "*", "exp(coefficient) AS odds_ratio", "coefficient >= 0 AS increases_risk"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the preprocessor and the weights to a new directory."""
        self.preprocessor.save(path)
        files.write_json(
            spark,
            f"{path}/weights.json",
            {"intercept": self.intercept, "slopes": self.slopes},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        return cls(
            Preprocessor.load(spark, path),
            **files.read_json(spark, f"{path}/weights.json"),
        )
