"""The refund-risk model: gradient-boosted trees from MLlib."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    transform,
    xxhash64,
)

from holdback.columns import LABEL, RISK, CLASS_WEIGHT
from holdback.config import STANDARD_MODEL, ModelSettings
from holdback.functions.numbers import nan_to_null, sigmoid
from holdback.operators.sampling import count_by_class, class_weight
from holdback.operators.trees import (
    make_leaf_finder,
    compute_leaf_log_odds,
    load_node_table,
)
from holdback.sources.scratch import materialize
from holdback.sources.small import collect_small, literal_array

# MLlib trees do not support missing values. This sentinel is below all real values, so one split isolates it.
MISSING_VALUE = -1e18
MAX_CONCURRENT_FITS = 6

_FEATURES_COL = "_inputs"
_MIN_PARTITION_ROWS = 5_000
_MAX_PARTITION_ROWS = 500_000

Case = TypeVar("Case")
Result = TypeVar("Result")


@dataclass(frozen=True)
class RiskModel:
    """A fitted GBT model with its ordered feature columns (``inputs``) and all candidate features (``offered``)."""

    trees: GBTClassificationModel
    inputs: Sequence[str]
    offered: Sequence[str] = ()
    _nodes: list[Row] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def predict(self, df: DataFrame, batched: bool = False) -> DataFrame:
        """Add the predicted refund probability. It is never null, even when features are missing.

        ``batched`` computes it by summing leaf values via ``with_leaves``, which gives the same result up to
        rounding. This is faster when the rows are also explained, because scoring and explanation then share one
        transfer of the features to Python.
        """
        if batched:
            leaf_log_odds = compute_leaf_log_odds(self.nodes(df.sparkSession))
            summed = self.with_leaves(
                df,
                lambda leaves: pa.array(sum(map(np.take, leaf_log_odds, leaves))),
                "double",
            )
            return summed.select(*df.columns, sigmoid(col("leaves")).alias(RISK))
        scored = self.trees.transform(self._with_vector(df))
        return scored.select(
            *df.columns, vector_to_array(col("_probability"))[1].alias(RISK)
        )

    def with_leaves(
        self,
        df: DataFrame,
        reducer: Callable[[np.ndarray], pa.Array] | None = None,
        return_type: str = "array<int>",
    ) -> DataFrame:
        """Add ``leaves``: the index of the leaf that the row reaches in each tree, numbered left to right.

        If ``reducer`` is given, it is applied to each batch's ``leaves[tree, row]`` matrix and the column holds its
        result instead: one ``return_type`` value per row. The leaf indices are then never sent to the JVM.
        """
        nodes = self.nodes(df.sparkSession)
        split_features = sorted({node.input_name for node in nodes} - {None}) or [
            self.inputs[0]
        ]
        find_leaves = make_leaf_finder(nodes, split_features, MISSING_VALUE)

        @arrow_udf(return_type)
        def leaves(batch: pa.Array) -> pa.Array:
            leaf_indices = find_leaves(batch)
            if reducer:
                return reducer(leaf_indices)
            return pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * len(leaf_indices), leaf_indices.T.ravel()
            )

        return df.select(
            *df.columns, leaves(_to_double_array(split_features)).alias("leaves")
        )

    def nodes(self, spark: SparkSession) -> list[Row]:
        """Return the rows of ``load_node_table``, collected once per model and cached."""
        if not self._nodes:
            node_table = load_node_table(spark, self.trees, self.inputs)
            self._nodes[:] = collect_small(
                node_table, "tree nodes", self.trees.totalNumNodes
            )
        return self._nodes

    def _with_vector(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _FEATURES_COL, array_to_vector(assemble_features(self.inputs))
        )


def assemble_features(feature_cols: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles, replacing null and NaN with ``MISSING_VALUE``."""
    return transform(
        _to_double_array(feature_cols),
        lambda value: coalesce(nan_to_null(value), lit(MISSING_VALUE)),
    )


def fit_risk_model(
    train: DataFrame,
    feature_cols: Sequence[str],
    settings: ModelSettings = STANDARD_MODEL,
) -> RiskModel:
    """Fit class-weighted gradient-boosted trees. ``train`` is read twice, so it should be materialized.

    Rows with identical features and label are merged into one row with their combined weight, then partitioned
    and sorted by content, so the fit does not depend on vendor IDs or on input order and partitioning. Constant
    and duplicate features are excluded from the model.
    """
    class_counts = count_by_class(train)
    if not all(class_counts.values()):
        raise ValueError(
            f"training needs both classes, but {class_counts[1]} train rows have a later refund and {class_counts[0]} have none"
        )
    examples = materialize(
        train.groupBy(assemble_features(feature_cols).alias(_FEATURES_COL), LABEL)
        .agg(
            (count("*") * class_weight(class_counts, settings.damping)).alias(
                CLASS_WEIGHT
            )
        )
        .repartition(_choose_num_partitions(sum(class_counts.values())), _FEATURES_COL)
        .sortWithinPartitions(xxhash64(_FEATURES_COL), LABEL)
    )
    classifier = GBTClassifier(
        featuresCol=_FEATURES_COL,
        labelCol=LABEL,
        weightCol=CLASS_WEIGHT,
        predictionCol="_prediction",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.rate,
        subsamplingRate=settings.subsample,
        maxBins=settings.bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    classifier.setProbabilityCol("_probability").setRawPredictionCol("_margin")
    feature_indices = _informative_places(examples, len(feature_cols))
    selected_features = transform(
        literal_array(feature_indices, "int"), lambda index: col(_FEATURES_COL)[index]
    )
    gbt_model = classifier.fit(
        examples.withColumn(_FEATURES_COL, array_to_vector(selected_features))
    )
    return RiskModel(
        gbt_model,
        tuple(feature_cols[index] for index in feature_indices),
        tuple(feature_cols),
    )


def fit_concurrently(
    spark: SparkSession,
    fit_func: Callable[[Case], Result],
    configs: Iterable[Case],
    train_rows: int = 0,
) -> Iterator[Result]:
    """Run independent fits concurrently and yield their results in input order.

    A fit runs hundreds of short jobs with idle executors in between, so several take little longer than one.
    However, each fit caches its training data and reads it in every job, so concurrency is reduced as
    ``train_rows`` grows to keep fits from evicting each other's cached data.
    """
    max_fits_in_memory = (
        spark.sparkContext.defaultParallelism
        * _MAX_PARTITION_ROWS
        // max(train_rows, 1)
    )
    pool = ThreadPoolExecutor(min(max(max_fits_in_memory, 1), MAX_CONCURRENT_FITS))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_func), config)
            for config in configs
        ]
        yield from (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)


def _to_double_array(feature_cols: Sequence[str]) -> Column:
    # Build a single SQL expression, because each Column object would cost dozens of Py4J calls.
    casts = ", ".join(f"CAST(`{name}` AS double)" for name in feature_cols)
    return expr(f"array({casts})")


def _informative_places(examples: DataFrame, num_features: int) -> list[int]:
    """Return the indices of features that are neither constant nor duplicates of an earlier one, or ``[0]`` if none.

    MLlib aggregates every feature of every row at each level of each tree. A constant feature offers no split,
    and a duplicate always loses the tie to its original, so dropping them saves work without changing the trees.
    """
    hashed = examples.select(xxhash64(_FEATURES_COL, LABEL).alias("row"), _FEATURES_COL)
    feature_stats = (
        hashed.select("row", posexplode(_FEATURES_COL).alias("place", "value"))
        .groupBy("place")
        .agg(
            (F.min("value") < F.max("value")).alias("varies"),
            bit_xor(xxhash64("row", "value")).alias("digest"),
        )
    )
    distinct_features = (
        feature_stats.filter("varies")
        .groupBy("digest")
        .agg(F.min("place").alias("place"))
    )
    return sorted(
        row.place for row in collect_small(distinct_features, "inputs", num_features)
    ) or [0]


def _choose_num_partitions(num_rows: int) -> int:
    """Choose a low partition count, subject to a size cap, because each tree level runs one task per partition."""
    return math.ceil(
        max(math.sqrt(num_rows / _MIN_PARTITION_ROWS), num_rows / _MAX_PARTITION_ROWS)
    )
