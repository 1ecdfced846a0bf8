"""Export recommendations as CSV with verbatim column names and a data dictionary for downstream validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, isnull, posexplode

from holdback.columns import COLLATERAL_PCT, RISK
from holdback.operators.contract import FeatureContract
from holdback.sources.files import HadoopFolder
from holdback.sources.sinks import (
    job_output,
    read_csv_with_header,
    round_collateral,
    write_csv_with_header,
)
from holdback.sources.small import create_small_df

DATA_DICTIONARY_FILE = "_dictionary.json"

_DATA_DICTIONARY_COLUMNS = {
    "ordinal": "int",
    "column_name": "string",
    "source_column": "string",
    "category": "string",
    "row_count": "bigint",
    "null_rows": "bigint",
    "set_rows": "bigint",
}


def publish_recommendations(
    recommendations: DataFrame, contract: FeatureContract, output_dir: str
) -> DataFrame:
    """Write all features, risk and collateral to ``<output_dir>/recommendations``, and return the data dictionary.

    The dictionary has one row per column: its header name, the category level it encodes, and control totals from
    the written files (row count, null count and, for indicator columns, the count of ones). It is stored alongside
    the CSV files as ``DATA_DICTIONARY_FILE``, so that it is overwritten together with them.
    """
    spark = recommendations.sparkSession
    output_df = round_collateral(
        recommendations.select(*contract.columns, RISK, COLLATERAL_PCT)
    )
    header_by_column = {
        indicator.column: indicator.name for indicator in contract.vocabulary.indicators
    }
    category_by_header = {
        indicator.name: (indicator.source, indicator.level)
        for indicator in contract.vocabulary.indicators
    }

    with job_output(output_df, output_dir, "recommendations") as path:
        write_csv_with_header(
            output_df,
            [header_by_column.get(name, name) for name in output_df.columns],
            path,
        )
        header, written_df = read_csv_with_header(spark, path, len(output_df.columns))
        control_totals = _compute_control_totals(written_df)
        entries = []
        for index, name in enumerate(header):
            row_count, null_count, ones_count = control_totals.get(index, (0, 0, 0))
            source, level = category_by_header.get(name, (None, None))
            entries.append(
                (
                    index + 1,
                    name,
                    source,
                    level,
                    row_count,
                    null_count,
                    ones_count if source else None,
                )
            )
        HadoopFolder(spark, path).write_json(
            DATA_DICTIONARY_FILE,
            [dict(zip(_DATA_DICTIONARY_COLUMNS, row, strict=True)) for row in entries],
        )
    return create_small_df(
        spark, entries, ", ".join(map(" ".join, _DATA_DICTIONARY_COLUMNS.items()))
    )


def _compute_control_totals(csv_df: DataFrame) -> dict[int, tuple[int, int, int]]:
    cells = csv_df.select(posexplode(array(*csv_df.columns)).alias("place", "text"))
    counts = cells.groupBy("place").agg(
        count("*"), count_if(isnull("text")), count_if(col("text") == "1")
    )
    return {row.place: row[1:] for row in counts.collect()}
