"""Check that backfills are partitioned by output row count rather than input row count."""

from datetime import date

from pyspark.sql.functions import spark_partition_id

from holdback.operators.timelines import build_monthly_snapshots
from tests.support import payment, table


def test_snapshot_partition_size_stays_bounded_as_vendor_count_grows(spark):
    for num_vendors in (500, 2000):
        payments_df = table(
            spark,
            "payments",
            [
                payment(vendor, "2022-06-01", loaded="2022-06-02")
                for vendor in range(num_vendors)
            ],
        )
        snapshots_df = build_monthly_snapshots(
            payments_df, date(2023, 1, 1), date(2024, 12, 1), task_rows=2400
        )
        partition_sizes = [
            count
            for _, count in snapshots_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) == 24 * num_vendors
            and max(partition_sizes) <= 1.5 * 2400
        )
