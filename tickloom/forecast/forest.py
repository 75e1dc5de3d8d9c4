"""Distributed training and scoring of a single random forest with MLlib."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil, sqrt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tickloom.forecast.features import HOUR_KEY, LABEL, LAGS
from tickloom.sources.scratch import cached


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 150
    depth: int = 5
    bins: int = 32
    seed: int = 7


DEFAULT_FOREST = ForestSettings()


@dataclass(frozen=True)
class TrainingSet:
    """Training data prepared once and reused across fits.

    The label is centred and scaled so that split precision does not depend on price magnitude, and so that a tree
    with an empty bootstrap sample predicts the mean rather than zero.
    """

    rows: DataFrame
    inputs: Sequence[str]
    low: float
    mean: float
    high: float

    @property
    def spread(self) -> float:
        return (self.high - self.low) or 1.0

    def fit(self, settings: ForestSettings = DEFAULT_FOREST) -> PipelineModel:
        """Fit a pipeline that adds ``prediction`` on the original label scale, clipped to the training label range."""
        assembler = VectorAssembler(inputCols=list(self.inputs), outputCol="features")
        regressor = RandomForestRegressor(
            predictionCol="scaled_prediction",
            numTrees=settings.trees,
            maxDepth=settings.depth,
            maxBins=settings.bins,
            seed=settings.seed,
        )
        scaled_df = self.rows.withColumn(
            "label", (col("label") - self.mean) / self.spread
        )
        unscaled_sql = f"{self.mean!r}D + scaled_prediction * {self.spread!r}D"
        clipped_sql = f"greatest({self.low!r}D, least({self.high!r}D, {unscaled_sql}))"
        inverse_scaler = SQLTransformer(
            statement=f"SELECT *, {clipped_sql} AS prediction FROM __THIS__"
        )
        return PipelineModel(
            [assembler, regressor.fit(assembler.transform(scaled_df)), inverse_scaler]
        )

    def predict_one(self, model: PipelineModel, inputs: Sequence[float]) -> float:
        """Score one feature vector with a model fitted on this training set, without running a Spark job."""
        _, forest, _ = model.stages
        return max(
            self.low,
            min(
                self.high,
                self.mean + forest.predict(Vectors.dense(inputs)) * self.spread,
            ),
        )


@contextmanager
def training_set(
    rows: DataFrame, inputs: Sequence[str] = LAGS, label: str = LABEL
) -> Iterator[TrainingSet | None]:
    """Yield a cached :class:`TrainingSet`, or ``None`` if ``rows`` is empty. The input is scanned twice.

    MLlib samples per partition, so a seed only reproduces a model given the same partitioning and row order. Here
    both depend only on the data, not on the cluster or the storage layout. Every task sends fixed-size histograms,
    so the partition count grows only with the square root of the row count.
    """
    n_rows, label_min, label_mean, label_max = rows.agg(
        count("*"), F.min(label), avg(label), F.max(label)
    ).first()
    if not n_rows:
        yield None
        return
    n_partitions = ceil(sqrt(n_rows / 1_000))
    partitioned_df = rows.repartition(n_partitions, *HOUR_KEY).sortWithinPartitions(
        *HOUR_KEY
    )
    with cached(partitioned_df.select(*inputs, col(label).alias("label"))) as train_df:
        yield TrainingSet(train_df, inputs, label_min, label_mean, label_max)


def fit_forest(
    rows: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
    inputs: Sequence[str] = LAGS,
    label: str = LABEL,
) -> PipelineModel | None:
    """Fit a random forest that predicts ``label`` from ``inputs``. Return ``None`` if ``rows`` is empty."""
    with training_set(rows, inputs, label) as train_set:
        return train_set.fit(settings) if train_set else None


def predict(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    """Add the model's ``prediction`` column. Return an empty DataFrame if ``model`` is ``None``."""
    if model is None:
        return rows.withColumn("prediction", lit(None).cast("double")).limit(0)
    return model.transform(rows).select(*rows.columns, "prediction")
