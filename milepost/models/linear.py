"""Linear regression that is fitted with MLlib and applied as a plain column expression."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from milepost.models.store import JsonPersistenceMixin, repeatable

# A small L2 penalty keeps the normal equations solvable when features are collinear.
_RIDGE_PENALTY = 1e-3


@dataclass(frozen=True)
class LinearModel(JsonPersistenceMixin):
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str], label_col: str) -> Self:
        """Fit by least squares on all rows. Empty input yields a model that predicts 0."""
        if df.isEmpty():
            return cls(0.0, {})
        training_df = df.select(
            array_to_vector(array(*feature_cols)).alias("features"), label_col
        )
        model = LinearRegression(
            labelCol=label_col, regParam=_RIDGE_PENALTY, solver="normal"
        ).fit(training_df)
        weights = dict(zip(feature_cols, map(repeatable, model.coefficients.toArray())))
        return cls(repeatable(model.intercept), weights)

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))
