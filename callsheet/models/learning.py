"""Shared training and evaluation for linear models, so each job only defines its features."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.sources.scratch import materialize, new_scratch_path
from callsheet.sources.tables import StoredTable

# Features are hashed into this many buckets, so category values never need to be collected, and a
# value not seen during training has no effect.
NUM_HASHED_FEATURES = 2**13

_SOLVER_PARAMS = {"regParam": 0.002, "maxIter": 50, "tol": 1e-5}


@dataclass(frozen=True)
class FeatureSpec:
    """Model features as SQL expressions. Missing values are also encoded as features."""

    numeric: Sequence[str]
    categorical: Sequence[str]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the `features` vector."""
        categorical = [*self.categorical, *(f"isnull({expr})" for expr in self.numeric)]
        inputs = {
            **{f"_number{i}": f"double({expr})" for i, expr in enumerate(self.numeric)},
            **{
                f"_label{i}": f"coalesce(string({expr}), '')"
                for i, expr in enumerate(categorical)
            },
        }
        hasher = FeatureHasher(
            numFeatures=NUM_HASHED_FEATURES, inputCols=[*inputs], outputCol="features"
        )
        return hasher.transform(df.select("*", *named_columns(**inputs))).drop(*inputs)


@dataclass(frozen=True)
class Predictions:
    """A model's scored rows and its evaluation metrics on the labelled ones."""

    rows: DataFrame
    quality: Mapping[str, float | None]

    def reported(self, model_name: str, folder: str | None = None) -> DataFrame:
        """Write the metrics to a single-row table, log them, and return the scored rows.

        Args:
            folder: Where to write the metrics. Defaults to a scratch folder, whose path is logged.
        """
        spark = self.rows.sparkSession
        table = StoredTable(spark, folder or new_scratch_path(spark, "model-quality"))
        metrics = {
            name: "double(NULL)" if value is None else sql_literal(value)
            for name, value in self.quality.items()
        }
        table.replace(
            spark.range(1).select(
                *named_columns(model=sql_literal(model_name), **metrics)
            )
        )
        # Use WARNING because it is the lowest level shown when logging is not configured.
        logging.getLogger("callsheet").warning(
            "%s on held-out rows: %s, stored in %s",
            model_name,
            dict(self.quality),
            table.path,
        )
        return self.rows


def log_scale(measure: str) -> str:
    """Return a SQL expression that log-transforms a long-tailed measure; negatives count as 0."""
    return f"log1p(IF({measure} < 0, 0, {measure}))"


def classify(
    train_df: DataFrame, test_df: DataFrame, features: FeatureSpec, label: str, out: str
) -> DataFrame:
    """Fit a logistic regression and add P(`label` is true), or 0.5 if there is no training data."""
    prepared_df = _prepare_training_data(train_df, features, label)
    if prepared_df.isEmpty():
        return test_df.selectExpr("*", f"0.5D AS {out}")
    model = LogisticRegression(family="binomial", **_SOLVER_PARAMS).fit(prepared_df)
    scored_df = _strip_training_summary(model, test_df.sparkSession).transform(
        features.encode(test_df)
    )
    return scored_df.select(
        *test_df.columns, vector_to_array("probability")[1].alias(out)
    )


def regress(
    train_df: DataFrame, test_df: DataFrame, features: FeatureSpec, label: str, out: str
) -> DataFrame:
    """Fit a linear regression and add the predicted `label`, or 0 if there is no training data."""
    prepared_df = _prepare_training_data(train_df, features, label)
    if prepared_df.isEmpty():
        return test_df.selectExpr("*", f"0D AS {out}")
    model = LinearRegression(solver="l-bfgs", predictionCol=out, **_SOLVER_PARAMS).fit(
        prepared_df
    )
    return model.transform(features.encode(test_df)).drop("features")


def evaluate_classifier(
    scored_df: DataFrame, label: str, probability_col: str
) -> Predictions:
    """Compute `auc` and the observed and predicted positive rates on the labelled rows."""
    scored_df = materialize(scored_df)
    labelled_df = scored_df.filter(f"{label} IS NOT NULL").selectExpr(
        f"double({label}) AS label", f"{probability_col} AS rawPrediction"
    )
    metrics = labelled_df.select(
        *named_columns(
            rows="count(*)",
            observed_rate="avg(label)",
            predicted_rate="avg(rawPrediction)",
        )
    ).first()
    has_both_classes = metrics.rows > 0 and 0 < metrics.observed_rate < 1
    auc = (
        BinaryClassificationEvaluator().evaluate(labelled_df)
        if has_both_classes
        else None
    )
    return Predictions(scored_df, {**metrics.asDict(), "auc": auc})


def _strip_training_summary(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    Scoring sends the model to every task. The summary holds a reference to the session, and a
    session that has ever used an `Observation` cannot be serialised.
    """
    model_path = new_scratch_path(spark, "model")
    model.write().session(spark).save(model_path)
    return LogisticRegressionModel.read().session(spark).load(model_path)


def _prepare_training_data(
    train_df: DataFrame, features: FeatureSpec, label: str
) -> DataFrame:
    labelled_df = train_df.filter(f"{label} IS NOT NULL")
    encoded_df = features.encode(labelled_df)
    return materialize(encoded_df.selectExpr("features", f"double({label}) AS label"))
