"""Fitting, applying and storing the tree models."""

import math
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from skyledger.forecasting.boosting import boost
from skyledger.forecasting.forest import grow_forests
from skyledger.forecasting.scoring import forest_estimate
from skyledger.schemas import FEATURE_COLUMNS, LABEL_COLUMN, READING_KEY
from skyledger.sources import files

SEED = 42
FOREST_NUM_TREES = 100
# The next temperature is close to the current one, so trees must resolve the temperature finely.
# MLlib's defaults, depth 5 and 32 bins, are too coarse for that and lose to persistence.
FOREST_MAX_DEPTH = 7
MAX_BINS = 128
# What a task may spend on split statistics. The default of 256 is no faster and fills small heaps.
HISTOGRAM_MEMORY_MB = 32
# MLlib caches about half a GB for a forest on so many rows, and slows badly once that spills.
MOST_CACHED_ROWS = 1_000_000
# Beyond so many rows it pays to fetch a forest's trees from MLlib and apply them to whole batches.
MAX_UNBINNED_ROWS = 1_000_000

BOOSTING_ITERATIONS = 8
BOOSTING_MAX_DEPTH = 7
BOOSTING_LEARNING_RATE = 0.3

# Every task sends statistics for all tree nodes, so many small tasks cost more than they save.
MIN_ROWS_PER_TASK = 9_000
MOST_ROWS_PER_TASK = 500_000
MAX_CONCURRENT_FITS = 4

_MODEL_SUBDIRS = {"metadata", "stages"}


class NotEnoughRowsError(ValueError):
    """A train or test set is empty."""


def require_nonzero_count(count: int, purpose: str) -> int:
    """The size of a train or test set, which must not be zero."""
    if not count:
        raise NotEnoughRowsError(
            f"the {purpose} set is empty: it has no row with all features"
        )
    return count


def fit(
    estimator: Estimator, train: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> PipelineModel:
    """Fit an estimator behind an assembler, which stores the feature order with the model."""
    return Pipeline(stages=[_build_assembler(features), estimator]).fit(train)


def fit_forest(train: DataFrame, max_depth: int = FOREST_MAX_DEPTH) -> PipelineModel:
    """One random forest for all cities, with every feature eligible at every split."""
    forest = _build_forest_regressor(max_depth)
    rows = require_nonzero_count(train.count(), "train")
    if rows <= MOST_CACHED_ROWS:
        return _fit_trees(forest, train, rows)
    return PipelineModel(
        [
            _build_assembler(FEATURE_COLUMNS),
            *grow_forests(forest, train, rows, [max_depth]),
        ]
    )


def fit_forest_per_depth(
    train: DataFrame, depths: Sequence[int]
) -> list[PipelineModel]:
    """What ``fit_forest`` gives at each depth. Large forests grow their common levels only once."""
    rows = require_nonzero_count(train.count(), "train")
    if rows <= MOST_CACHED_ROWS:
        return fit_forests((train, depth) for depth in depths)
    grown = grow_forests(_build_forest_regressor(max(depths)), train, rows, depths)
    return [PipelineModel([_build_assembler(FEATURE_COLUMNS), each]) for each in grown]


def fit_forests(trials: Iterable[tuple[DataFrame, int]]) -> list[PipelineModel]:
    """A forest for each pair of train rows and depth.

    They are fitted side by side, since one alone leaves the cores idle between its many jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        fits = [
            pool.submit(
                inheritable_thread_target(train.sparkSession)(fit_forest), train, depth
            )
            for train, depth in trials
        ]
        return [each.result() for each in fits]


def fit_boosted_trees(train: DataFrame) -> PipelineModel:
    """Gradient-boosted trees for all cities."""
    trees = GBTRegressor(
        labelCol=LABEL_COLUMN,
        maxIter=BOOSTING_ITERATIONS,
        maxDepth=BOOSTING_MAX_DEPTH,
        stepSize=BOOSTING_LEARNING_RATE,
        maxBins=MAX_BINS,
        seed=SEED,
    )
    rows = require_nonzero_count(train.count(), "train")
    if rows <= MOST_CACHED_ROWS:
        return _fit_trees(trees, train, rows)
    return PipelineModel([_build_assembler(FEATURE_COLUMNS), boost(trees, train, rows)])


def get_feature_columns(model: PipelineModel) -> list[str]:
    """The columns that the model reads, in the order it learned them."""
    return model.stages[0].getInputCols()


def get_max_depth(model: PipelineModel) -> int:
    """The depth to which the model's trees were allowed to grow."""
    return model.stages[-1].getMaxDepth()


def predict(model: PipelineModel, rows: DataFrame, count: int = 0) -> DataFrame:
    """Add the model's ``prediction``. The rows must have all its features.

    Each task takes its rows in the order of their temperature. Consecutive rows then walk the same
    branches, which stay in the processor's cache; a whole forest does not fit there. Give the
    ``count`` of the rows if it is known: many rows get the same predictions in a faster way.
    """
    if "temperature_c" in rows.columns and not rows.isStreaming:
        rows = rows.sortWithinPartitions("temperature_c")
    if count > MAX_UNBINNED_ROWS and isinstance(
        model.stages[-1], RandomForestRegressionModel
    ):
        estimate = forest_estimate(
            rows.sparkSession, model.stages[-1], get_feature_columns(model)
        )
        return rows.withColumn("prediction", estimate)
    return model.transform(rows).drop("features")


def save_model(model: PipelineModel, path: str) -> None:
    """Store a model with its feature order. It may replace an older model, but nothing else."""
    if not set(files.list_names(SparkSession.active(), path)) <= _MODEL_SUBDIRS:
        raise FileExistsError(f"{path} holds something other than a model")
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """The model that ``save_model`` stored."""
    return PipelineModel.load(path)


def num_training_partitions(rows: int) -> int:
    """The partitions to fit on. MLlib samples per partition, so the cluster must have no say.

    Up to ``MOST_ROWS_PER_TASK``, the number of partitions and their size grow alike.
    """
    return math.ceil(
        max(math.sqrt(rows / MIN_ROWS_PER_TASK), rows / MOST_ROWS_PER_TASK)
    )


def _build_forest_regressor(max_depth: int) -> RandomForestRegressor:
    return RandomForestRegressor(
        labelCol=LABEL_COLUMN,
        numTrees=FOREST_NUM_TREES,
        featureSubsetStrategy="all",
        maxDepth=max_depth,
        maxBins=MAX_BINS,
        maxMemoryInMB=HISTOGRAM_MEMORY_MB,
        seed=SEED,
    )


def _build_assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def _fit_trees(estimator: Estimator, train: DataFrame, rows: int) -> PipelineModel:
    """Grow trees on all the train rows.

    Partitions and row order are fixed first, so that the seed means the same model everywhere.
    Sorting by temperature also sends consecutive rows down the same branches, which is faster.
    """
    dealt = train.repartition(num_training_partitions(rows), *READING_KEY)
    return fit(
        estimator,
        dealt.select(*FEATURE_COLUMNS, LABEL_COLUMN).sortWithinPartitions(
            *FEATURE_COLUMNS, LABEL_COLUMN
        ),
    )
