"""The feature contract: the ordered columns that a model was trained on, and the settings needed to rebuild them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdback.columns import ACCOUNT_NUMERIC_COLUMNS, VENDOR_ID
from holdback.config import STANDARD_WINDOWS, FeatureWindows, TrailingWindow
from holdback.operators.encoding import Vocabulary
from holdback.operators.features import DATE_COLUMNS, get_payment_feature_names
from holdback.sources.files import HadoopFolder
from holdback.sources.small import create_small_df

CONTRACT_FILE = "features.json"
NON_FEATURE_COLUMNS = ("no_of_employees", *DATE_COLUMNS)


@dataclass(frozen=True)
class FeatureContract:
    """The ordered feature schema: vendor id, payment features, numeric account attributes and one-hot indicators."""

    windows: FeatureWindows
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls, accounts: DataFrame, windows: FeatureWindows = STANDARD_WINDOWS
    ) -> FeatureContract:
        """Build a contract by fitting the category vocabulary on the training accounts."""
        return cls(windows, Vocabulary.fit(accounts))

    @property
    def numeric_features(self) -> list[str]:
        """The names of all features except the one-hot indicators."""
        return [*get_payment_feature_names(self.windows), *ACCOUNT_NUMERIC_COLUMNS]

    @property
    def indicator_columns(self) -> list[str]:
        """The column names of the one-hot indicators."""
        return [indicator.column for indicator in self.vocabulary.indicators]

    @property
    def inputs(self) -> list[str]:
        """The model's input columns, which exclude the vendor id."""
        return [*self.numeric_features, *self.indicator_columns]

    @property
    def columns(self) -> list[str]:
        """All columns of a feature table except the label."""
        return [VENDOR_ID, *self.inputs]

    def feature_of(self, column: str) -> str:
        """Return the categorical source column for an indicator, or the column itself otherwise."""
        return next(
            (
                indicator.source
                for indicator in self.vocabulary.indicators
                if indicator.column == column
            ),
            column,
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per column, with its position and, for an indicator, its source and level."""
        entries = [(name, None, None) for name in (VENDOR_ID, *self.numeric_features)]
        entries += [
            (indicator.name, indicator.source, indicator.level)
            for indicator in self.vocabulary.indicators
        ]
        rows = [(ordinal, *entry) for ordinal, entry in enumerate(entries, start=1)]
        schema = (
            "ordinal int, column_name string, source_column string, category string"
        )
        return create_small_df(spark, rows, schema)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``<folder>/features.json``, replacing an earlier one."""
        document = {
            "columns": self.columns,
            "recent_days": self.windows.recent_days,
            "trailing_windows": [window._asdict() for window in self.windows.trailing],
            "categories": dict(self.vocabulary.values),
        }
        HadoopFolder(spark, folder).write_json(CONTRACT_FILE, document)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureContract:
        """Load a saved contract. Raise ``ValueError`` if its columns differ from those the current code produces."""
        document = HadoopFolder(spark, folder).read_json(CONTRACT_FILE)
        trailing = tuple(
            TrailingWindow(**window) for window in document["trailing_windows"]
        )
        contract = cls(
            FeatureWindows(document["recent_days"], trailing),
            Vocabulary(document["categories"]),
        )
        if contract.columns != document["columns"]:
            raise ValueError(
                f"the features saved in {folder} are not the ones computed now; train again"
            )
        return contract


def align_to_contract(
    df: DataFrame, contract: FeatureContract, *extra_cols: str
) -> DataFrame:
    """Select the contract's columns in order, then ``extra_cols``. Missing contract columns are 0; nulls stay null."""
    existing_cols = {name.lower() for name in df.columns}
    aligned_cols = [
        name if name.lower() in existing_cols else lit(0).alias(name)
        for name in contract.columns
    ]
    return df.select(*aligned_cols, *extra_cols)


def drop_non_features(df: DataFrame) -> DataFrame:
    """Drop the employee count and the first and last dates. For duplicate column names, keep the first occurrence."""
    position_by_name: dict[str, int] = {}
    for position, name in enumerate(df.columns):
        if name.lower() not in NON_FEATURE_COLUMNS:
            position_by_name.setdefault(name, position)
    positional_df = df.toDF(*[f"_{position}" for position in range(len(df.columns))])
    return positional_df.select(
        [col(f"_{position}").alias(name) for name, position in position_by_name.items()]
    )
