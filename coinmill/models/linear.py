"""Linear and logistic regression over named feature columns, with evaluation metrics."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinmill.operators.python_rows import create_small_df
from coinmill.sources.tables import Table

logger = logging.getLogger(__name__)

# Train/test split for the registered jobs: train before this date, test on and after it.
FIRST_TEST_DAY = date(2024, 2, 15)
# Ridge penalty in pseudo-observations: strong on small training sets, negligible on large ones.
PRIOR_EXAMPLES = 2.0

EvaluationMetrics = dict[str, float | None]


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (F.col(name) * weight for name, weight in sorted(self.weights.items()))
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the score from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.score()))

    def save(self, table: Table, metrics: EvaluationMetrics) -> None:
        """Log the test ``metrics`` and overwrite ``table`` with one row of model and metrics."""
        logger.info("model %s: %s", table.path, metrics)
        row = {"intercept": self.intercept, "weights": self.weights, "quality": metrics}
        schema = (
            "intercept double, weights map<string,double>, quality map<string,double>"
        )
        table.replace(create_small_df(table.spark, [row], schema))

    @classmethod
    def load(cls, table: Table) -> "LinearModel":
        """Load a model written by `save`."""
        row = table.read().first()
        return cls(row.intercept, row.weights)


def _fit(
    examples: DataFrame, features: Sequence[str], family: str, n_rows: int
) -> LinearModel:
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    regression = GeneralizedLinearRegression(
        family=family, regParam=PRIOR_EXAMPLES / n_rows
    )
    model = regression.fit(vectors)
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    return LinearModel(model.intercept, weights)


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], target: Column
) -> LinearModel:
    """Fit a ridge regression. If the training set is empty, the model predicts 0."""
    examples = examples.select(*features, target.alias("label"))
    n_rows, min_label, max_label = examples.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return LinearModel(min_label or 0.0)
    return _fit(examples, features, "gaussian", n_rows)


def fit_logistic(
    examples: DataFrame, features: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a logistic regression, falling back to the smoothed base rate if a class is missing."""
    examples = examples.select(
        *features, F.col(label_col).cast("double").alias("label")
    )
    n_rows, n_positives = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positives in (0, n_rows):
        return LinearModel(math.log((n_positives + 1) / (n_rows - n_positives + 1)))
    return _fit(examples, features, "binomial", n_rows)


def evaluate_classifier(
    scored: DataFrame, probability_col: str, label_col: str
) -> EvaluationMetrics:
    """Compute the row count, positive count, Brier score and ROC AUC of a scored test set."""
    scored = scored.select(
        probability_col, F.col(label_col).cast("double").alias("label")
    )
    metrics = scored.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg(F.pow(F.col(probability_col) - F.col("label"), 2)).alias("brier_score"),
    ).first()
    has_both_classes = 0 < metrics.positives < metrics.rows
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    return {
        **metrics.asDict(),
        "roc_area": evaluator.evaluate(scored) if has_both_classes else None,
    }
