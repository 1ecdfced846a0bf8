"""One-hot encoding of categorical account attributes, with one named column per level."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count, groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    lit,
    transform,
    when,
)

from holdback.columns import CATEGORICAL_COLUMNS, HAS_ACCOUNT
from holdback.sources.small import collect_small, literal_array, create_small_df

# Level name used for null. A value equal to this string is also encoded as null, to keep indicator names unique.
NULL_LEVEL = "nan"


class Indicator(NamedTuple):
    """A single one-hot (0/1) column.

    ``name`` contains the level verbatim. ``column`` is the sanitized column name: only letters, digits and
    underscores, and unique under Spark's case-insensitive name resolution.
    """

    source: str
    level: str | None
    name: str
    column: str


@dataclass(frozen=True)
class Vocabulary:
    """The non-null values of each categorical column seen during training, sorted by code point."""

    values: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, accounts: DataFrame, source_cols: Sequence[str] = CATEGORICAL_COLUMNS
    ) -> Vocabulary:
        """Collect the distinct values. Each becomes a column, so excessive cardinality raises an error."""
        return cls._collect(unpivot_categories(accounts, source_cols), source_cols)

    def found_in(self, accounts: DataFrame) -> Vocabulary:
        """Return the subset of this vocabulary found in ``accounts``, which may have any number of unseen values."""
        known_df = accounts.select(
            [when(self.knows(name), col(name)).alias(name) for name in self.values]
        )
        return self._collect(
            unpivot_categories(known_df, list(self.values)), list(self.values)
        )

    def knows(self, source: str) -> Column:
        """Return a condition that is true if the source column's value is null or was seen during training."""
        value = col(source).cast("string")
        return value.isNull() | value.isin(list(self.values[source]))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame with one (``source_column``, ``category``) row per value."""
        pairs = [
            (source, value)
            for source, values in self.values.items()
            for value in values
        ]
        return create_small_df(spark, pairs, "source_column string, category string")

    @cached_property
    def indicators(self) -> list[Indicator]:
        """All indicators, grouped by source column: one per level, followed by one for null."""
        indicators, used_names = [], set()
        for source, values in self.values.items():
            null_name = f"{source.upper()}_{NULL_LEVEL}"
            null_indicator = Indicator(
                source, None, null_name, _allocate_column_name(null_name, used_names)
            )
            for value in values:
                if value != NULL_LEVEL:
                    name = f"{source.upper()}_{value}"
                    indicators.append(
                        Indicator(
                            source, value, name, _allocate_column_name(name, used_names)
                        )
                    )
            indicators.append(null_indicator)
        return indicators

    def indicators_of(self, source: str) -> list[Indicator]:
        """Return the indicators for one source column."""
        return [
            indicator for indicator in self.indicators if indicator.source == source
        ]

    @classmethod
    def _collect(cls, values: DataFrame, source_cols: Sequence[str]) -> Vocabulary:
        pairs = collect_small(values.dropna().distinct(), "category levels")
        return cls(
            {
                source: sorted(value for name, value in pairs if name == source)
                for source in source_cols
            }
        )


def unpivot_categories(
    accounts: DataFrame, source_cols: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Unpivot to one (``source_column``, ``category``) row per account and categorical column."""
    string_df = accounts.select(
        [col(source).cast("string").alias(source) for source in source_cols]
    )
    return string_df.unpivot([], list(source_cols), "source_column", "category")


def one_hot_encode(df: DataFrame, indicators: Sequence[Indicator]) -> DataFrame:
    """Add the indicator columns. Indicators with the same source column must be contiguous in ``indicators``.

    A value with no matching indicator is encoded as all zeros. If ``has_account`` is false, all indicators are null.
    """
    flag_arrays, select_exprs = {}, []
    for source, group in groupby(indicators, key=attrgetter("source")):
        levels = list(group)
        matches = _level_match_flags(levels)
        flag_arrays[f"_{source}_flags"] = (
            when(col(HAS_ACCOUNT), matches) if HAS_ACCOUNT in df.columns else matches
        )
        select_exprs += [
            f"_{source}_flags[{index}] AS `{level.column}`"
            for index, level in enumerate(levels)
        ]
    return df.withColumns(flag_arrays).selectExpr("*", *select_exprs).drop(*flag_arrays)


def active_indicator_name(indicators: Sequence[Indicator]) -> Column:
    """Return the name of the first indicator set to 1, or null for an unseen level or a vendor without an account."""
    return get(
        _indicator_name_array(indicators),
        array_position(indicator_array(indicators), 1).cast("int") - 1,
    )


def indicator_array(indicators: Sequence[Indicator]) -> Column:
    """Combine the indicator columns into a single array column."""
    return array(*[indicator.column for indicator in indicators])


def _indicator_name_array(indicators: Sequence[Indicator]) -> Column:
    return literal_array((indicator.name for indicator in indicators), "string")


def _level_match_flags(indicators: Sequence[Indicator]) -> Column:
    """Return a 0/1 array marking which of one source column's indicators matches the row's value."""
    value = coalesce(col(indicators[0].source).cast("string"), lit(NULL_LEVEL))
    levels = literal_array(
        (
            NULL_LEVEL if indicator.level is None else indicator.level
            for indicator in indicators
        ),
        "string",
    )
    return transform(levels, lambda level: (level == value).cast("int"))


def _allocate_column_name(name: str, used_names: set[str]) -> str:
    """Return a sanitized column name that is not in ``used_names`` (ignoring case), and add it to that set."""
    base_name = re.sub(r"\W", "_", name)
    candidates = chain([base_name], (f"{base_name}_{suffix}" for suffix in count(2)))
    column = next(
        candidate
        for candidate in candidates
        if candidate.upper().casefold() not in used_names
    )
    used_names.add(column.upper().casefold())
    return column
