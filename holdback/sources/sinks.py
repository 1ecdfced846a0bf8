"""Write and read job outputs.

Each output has its own path in the job's folder and a sibling marker file that records its schema once the
write completes. A rerun overwrites an existing path only if it has a marker file.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from holdback.columns import COLLATERAL_PCT, RISK, VENDOR_ID
from holdback.sources.files import HadoopFolder, join_path
from holdback.sources.small import collect_small

Report = dict[str, list[dict]]
REPORT_FILE = "report.json"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_IDS_PER_PARTITION = 1 << 33

log = logging.getLogger(__name__)


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back."""
    with job_output(rows, folder, name) as path:
        rows.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", list(partition_by)
        )
    return _read_table(rows, path)


def replace_partitions(
    rows: DataFrame, folder: str, name: str, column: str, values: Sequence[date]
) -> DataFrame:
    """Overwrite the given date partitions, clearing those with no data in ``rows``, and return the full table."""
    spark = rows.sparkSession
    observation = Observation()
    with job_output(rows, folder, name) as path:
        observed_df = rows.observe(observation, collect_set(column).alias("values"))
        observed_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", column
        )
        for partition in (
            f"{column}={value}"
            for value in set(values) - set(observation.get["values"])
        ):
            if HadoopFolder(spark, path).holds(partition):
                rows.drop(column).limit(0).write.parquet(
                    join_path(path, partition), "overwrite"
                )
    return _read_table(rows, path)


def write_csv(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write RFC 4180 CSV files with headers, one per task, and read them back."""
    with job_output(rows, folder, name) as path:
        rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return _read_csv(rows.sparkSession, folder, name)


def write_csv_with_header(
    rows: DataFrame, header_names: Sequence[str], path: str
) -> None:
    """Write CSV files with a custom header to a ``job_output`` path. Names that differ only in case are allowed."""
    spark = rows.sparkSession
    header = lit(list(header_names))

    def write_records(records_df: DataFrame) -> None:
        fields_df = records_df.selectExpr(
            *[f"record[{i}]" for i in range(len(header_names))]
        )
        fields_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(
            path, "overwrite", header=False
        )

    strings_df = rows.select(
        array(*[col(name).cast("string") for name in rows.columns]).alias("record")
    )
    is_first_in_partition = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    records = when(is_first_in_partition, array(header, "record")).otherwise(
        array("record")
    )
    write_records(
        strings_df.select(records.alias("records")).select(
            explode("records").alias("record")
        )
    )
    if spark.read.text(path).isEmpty():
        write_records(spark.range(1, numPartitions=1).select(header.alias("record")))


def read_csv_with_header(
    spark: SparkSession, path: str, num_columns: int
) -> tuple[list[str], DataFrame]:
    """Read ``write_csv_with_header`` output. Return the header and the records as string columns in header order."""
    schema = ", ".join(f"field_{i} string" for i in range(num_columns))
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, maxColumns=num_columns + 1
    )
    records_df = reader.csv(path, header=False, lineSep="\n")
    header_names = list(records_df.first())
    return header_names, records_df.where(
        array(*records_df.columns) != lit(header_names)
    )


def round_collateral(rows: DataFrame) -> DataFrame:
    """Round collateral for output to remove floating-point noise, e.g. 0.15000000000000002 becomes 0.15."""
    return rows.withColumn(COLLATERAL_PCT, F.round(COLLATERAL_PCT, 10))


def write_recommendations(recommendations: DataFrame, folder: str) -> DataFrame:
    """Write all features, risk and collateral to ``<folder>/recommendations``."""
    return write_csv(round_collateral(recommendations), folder, "recommendations")


def write_summary(recommendations: DataFrame, folder: str) -> DataFrame:
    """Write only vendor, risk and collateral to ``<folder>/summary``."""
    return write_csv(
        round_collateral(recommendations.select(VENDOR_ID, RISK, COLLATERAL_PCT)),
        folder,
        "summary",
    )


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``write_summary`` output with its original schema. Raise ``FileNotFoundError`` if it is incomplete."""
    return _read_csv(spark, folder, "summary")


def collect_report(sections: Mapping[str, DataFrame]) -> Report:
    """Collect each section's small DataFrame to the driver as a list of dicts."""
    return {
        title: [
            row.asDict() for row in collect_small(df, f"rows in the {title} report")
        ]
        for title, df in sections.items()
    }


def write_report(spark: SparkSession, report: Report, folder: str) -> None:
    """Log a report and save it as ``<folder>/report.json``."""
    for title, records in report.items():
        log.info(
            "%s:\n%s",
            title,
            pd.DataFrame(records).to_string(index=False) if records else "none",
        )
    HadoopFolder(spark, folder).write_json(REPORT_FILE, report)


@contextmanager
def job_output(rows: DataFrame, folder: str, name: str) -> Iterator[str]:
    """Yield the output path ``<folder>/<name>``. Raise ``FileExistsError`` if it exists without a marker file."""
    parent = HadoopFolder(rows.sparkSession, folder)
    path = join_path(folder, name)
    if parent.holds(name) and not parent.holds(_marker_file_name(name)):
        raise FileExistsError(f"{path} exists and is not the output of an earlier run")
    parent.write_json(_marker_file_name(name), {"schema": None})
    yield path
    parent.write_json(_marker_file_name(name), {"schema": rows.schema.jsonValue()})


def _read_table(rows: DataFrame, path: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def _read_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    parent = HadoopFolder(spark, folder)
    path = join_path(folder, name)
    schema = (
        parent.read_json(_marker_file_name(name))["schema"]
        if parent.holds(_marker_file_name(name))
        else None
    )
    if schema is None:
        raise FileNotFoundError(f"no job has finished writing {path}")
    return (
        spark.read.schema(StructType.fromJson(schema))
        .options(**_CSV_OPTIONS, multiLine=True)
        .csv(path)
    )


def _marker_file_name(name: str) -> str:
    return f".{name}.output"
