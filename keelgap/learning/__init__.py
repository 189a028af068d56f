"""Models trained on fixes, with feature extraction in Spark and fitting in MLlib or Spark SQL."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

# Train/test split: forecasting models train on data before this UTC day and test on the rest.
FIRST_TEST_DAY = date(2021, 12, 22)


@dataclass(frozen=True)
class TrainingResult:
    """A model's predictions and its evaluation metrics on held-out data."""

    predictions: DataFrame
    quality: dict[str, float | None]
