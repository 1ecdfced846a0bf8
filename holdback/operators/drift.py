"""Profile feature tables and measure drift between training and scoring data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_samp,
    explode_outer,
    expr,
    lit,
    percentile_approx,
    stddev,
    try_divide,
    when,
)

from holdback.columns import LABEL
from holdback.operators.encoding import unpivot_categories
from holdback.sources.small import create_small_df

# Each distribution is summarised by this many quantiles, which keeps the KS distance error within about 0.002.
QUANTILE_POINTS = 1_000
QUANTILE_ACCURACY = 4_000


def feature_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per feature with its counts, range, mean, standard deviation and Pearson label correlation.

    The correlation is null if the feature or the label is constant over the rows where the feature is non-null.
    """
    value = col("value")
    label = when(value.isNotNull(), col(LABEL))
    both_vary = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
    correlation = try_divide(covar_samp(value, label), stddev(value) * stddev(label))
    return (
        _unpivot_features(df, features, LABEL)
        .groupBy("feature_name")
        .agg(
            count(value).alias("value_count"),
            (count("is_row") - count(value)).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev(value).alias("stddev_value"),
            when(both_vary, correlation).alias("label_correlation"),
        )
    )


def compute_train_serve_drift(
    training: DataFrame, scoring: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per feature with exact null rates and means, and an approximate Kolmogorov-Smirnov distance.

    The distance is computed from quantile sketches of the two tables, so neither has to be sorted.
    """
    sides = {"training": training, "scoring": scoring}
    tagged = [
        df.select(*features, lit(side).alias("side")) for side, df in sides.items()
    ]
    values = _unpivot_features(tagged[0].unionByName(tagged[1]), features, "side")
    percentiles_sql = ", ".join(
        f"{(point + 0.5) / QUANTILE_POINTS}D" for point in range(QUANTILE_POINTS)
    )
    summaries = values.groupBy("feature_name", "side").agg(
        avg(col("value").isNull().cast("int")).alias("null_share"),
        avg("value").alias("mean"),
        percentile_approx(
            "value", expr(f"array({percentiles_sql})"), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )

    def side_col(side: str, column: str) -> Column:
        return when(col("side") == side, col(column))

    cdf_window = Window.partitionBy("feature_name").orderBy("quantile")
    rank_diff = count(side_col("training", "quantile")).over(cdf_window) - count(
        side_col("scoring", "quantile")
    ).over(cdf_window)
    both_have_values = (count(side_col("training", "quantile")) > 0) & (
        count(side_col("scoring", "quantile")) > 0
    )
    return (
        summaries.withColumn("quantile", explode_outer("quantiles"))
        .withColumn("gap", F.abs(rank_diff) / QUANTILE_POINTS)
        .groupBy("feature_name")
        .agg(
            *[
                F.max(side_col(side, name)).alias(f"{side}_{name}")
                for name in ("null_share", "mean")
                for side in sides
            ],
            when(both_have_values, F.max("gap")).alias("ks_distance"),
        )
    )


def category_drift(
    training_accounts: DataFrame, fresh_accounts: DataFrame
) -> DataFrame:
    """Return each category level's row count and share in both snapshots, marked 'known', 'unseen' or 'vanished'."""
    values = unpivot_categories(training_accounts).withColumn("fresh", lit(False))
    values = values.unionByName(
        unpivot_categories(fresh_accounts).withColumn("fresh", lit(True))
    )
    training_count = count_if(~col("fresh"))
    fresh_count = count_if("fresh")
    status = (
        when(col("category").isNull(), "known")
        .when(training_count == 0, "unseen")
        .when(fresh_count == 0, "vanished")
        .otherwise("known")
    )
    return values.groupBy("source_column", "category").agg(
        training_count.alias("training_rows"),
        fresh_count.alias("fresh_rows"),
        try_divide(training_count, lit(training_accounts.count())).alias(
            "training_share"
        ),
        try_divide(fresh_count, lit(fresh_accounts.count())).alias("fresh_share"),
        status.alias("level_status"),
    )


def _unpivot_features(df: DataFrame, features: Sequence[str], id_col: str) -> DataFrame:
    """Unpivot features to long format, adding a placeholder row per feature so all appear even if ``df`` is empty."""
    numeric_df = df.select(
        id_col, *[col(name).cast("double").alias(name) for name in features]
    )
    long_df = numeric_df.unpivot(
        [id_col], list(features), "feature_name", "value"
    ).withColumn("is_row", lit(True))
    placeholders = create_small_df(
        df.sparkSession, [(name,) for name in features], "feature_name string"
    )
    return long_df.unionByName(placeholders.coalesce(1), allowMissingColumns=True)
