"""Root mean square percentage error, as a column aggregate and as an ML evaluator."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_pct_error(actual: Column, predicted: Column) -> Column:
    """((y - p) / y)^2 for rows whose actual y is not 0 (null otherwise)."""
    y = actual.cast("double")
    return F.when(y != 0, F.pow((y - predicted.cast("double")) / y, 2))


def rmspe(actual: Column, predicted: Column) -> Column:
    """sqrt(mean(((y - p) / y)^2)) over rows with y != 0; null when no row qualifies."""
    return F.sqrt(F.avg(squared_pct_error(actual, predicted)))


def scored_count(actual: Column) -> Column:
    """Rows that enter the RMSPE: actual present and not 0."""
    return F.count(F.when(actual.cast("double") != 0, F.lit(1)))


def rmspe_table(df: DataFrame, label: str = "Sales", prediction: str = "prediction") -> DataFrame:
    """One row: n_scored and rmspe."""
    return df.agg(scored_count(F.col(label)).alias("n_scored"),
                  rmspe(F.col(label), F.col(prediction)).alias("rmspe"))


class RMSPEEvaluator(Evaluator, HasLabelCol, HasPredictionCol):
    """RMSPE as a pyspark.ml evaluator; smaller is better, NaN when nothing is scored."""

    def __init__(self, labelCol: str = "label", predictionCol: str = "prediction"):
        super().__init__()
        self._set(labelCol=labelCol, predictionCol=predictionCol)

    def _evaluate(self, dataset: DataFrame) -> float:
        row = dataset.agg(rmspe(F.col(self.getLabelCol()), F.col(self.getPredictionCol()))).first()
        return float("nan") if row[0] is None else float(row[0])

    def isLargerBetter(self) -> bool:
        return False


__all__ = ["rmspe", "rmspe_table", "scored_count", "squared_pct_error", "RMSPEEvaluator", "math"]
