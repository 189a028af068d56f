"""Reproducible training with MLlib."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

SEED = 7

_ROWS_PER_PARTITION = 50_000


def repartition_deterministically(df: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition and sort by key, since MLlib's sampling depends on partitioning and row order."""
    return df.repartition(n_rows // _ROWS_PER_PARTITION + 1, *key).sortWithinPartitions(
        *key
    )


class RandomForest:
    """Random forest classifier for string labels. ``labels`` lists the training classes, sorted."""

    def __init__(
        self,
        train_df: DataFrame,
        key: str,
        features: Sequence[str],
        label: str,
        depth: int,
    ) -> None:
        self.label_counts = dict(train_df.groupBy(label).count().collect())
        self.labels = sorted(self.label_counts)
        self._model: PipelineModel | None = None
        if len(self.labels) < 2:
            return
        indexer = StringIndexerModel.from_labels(self.labels, label, "_label")
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="_features"),
            RandomForestClassifier(
                featuresCol="_features",
                labelCol="_label",
                numTrees=60,
                maxDepth=depth,
                minInstancesPerNode=2,
                seed=SEED,
            ),
        ]
        partitioned_df = repartition_deterministically(
            train_df, sum(self.label_counts.values()), key
        )
        self._model = Pipeline(stages=stages).fit(indexer.transform(partitioned_df))

    def with_chances(self, df: DataFrame) -> DataFrame:
        """Add a ``chances`` array of class probabilities, in the order of ``labels``."""
        if self._model is None:
            return df.selectExpr(
                "*", f"array_repeat(1D, {len(self.labels)}) AS chances"
            )
        probabilities = vector_to_array("probability").alias("chances")
        return self._model.transform(df).select(*df.columns, probabilities)
