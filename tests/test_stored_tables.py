"""Tests for stored tables and their maintenance jobs, including reruns and failure recovery."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnull, lit, month, raise_error, rand, when

from holdback.jobs import upkeep
from holdback.operators import features
from holdback.sources.small import create_small_df
from holdback.sources.stored_table import (
    MAX_RETAINED_COMMITS,
    MAX_CHANGE_SETS,
    CommitLog,
    IdempotencyKey,
    StoredTable,
)
from tests.support import account, assert_same_rows, payment, run, table


def pairs(spark, *rows):
    return create_small_df(spark, rows, "key long, value string")


def inject_failure(df, column):
    return df.withColumn(
        column, when(rand() < 0, col(column)).otherwise(raise_error("stopped"))
    )


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), ["key"])
    expected = {}
    for step in range(MAX_CHANGE_SETS + 3):
        changes = {step: "new", step // 2: f"step {step}", None: f"null at {step}"}
        stored_table.upsert(pairs(spark, *changes.items()))
        expected |= changes
        if step >= MAX_CHANGE_SETS:
            assert_same_rows(StoredTable(spark, str(tmp_path)).read(), expected.items())


def test_appends_are_compacted_periodically(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    last_step = MAX_CHANGE_SETS + 1
    for step in range(last_step + 1):
        stored_table.append(
            pairs(spark, (step, "x")),
            shrink=lambda existing_df: existing_df.filter("key = 0"),
        )
    assert_same_rows(stored_table.read(), [(0, "x"), (last_step, "x")])


def test_metadata_is_committed_atomically_with_rows(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path), ["key"])
    assert stored_table.notes() == {}
    stored_table.upsert(pairs(spark, (1, "a")), IdempotencyKey("feed", 1), mark="first")
    stored_table.upsert(
        pairs(spark, (1, "b")), IdempotencyKey("feed", 1), mark="sent again"
    )
    assert (stored_table.notes(), stored_table.read().first().value) == (
        {"mark": "first"},
        "a",
    )


def test_append_is_applied_once_per_idempotency_key(spark, tmp_path):
    for sequence in (0, 1, 1, 0):
        StoredTable(spark, str(tmp_path)).append(
            pairs(spark, (sequence, "x")), IdempotencyKey("feed", sequence)
        )
    stored_table = StoredTable(spark, str(tmp_path))
    assert_same_rows(stored_table.read(), [(0, "x"), (1, "x")])
    assert stored_table.has_applied(
        IdempotencyKey("feed", 1)
    ) and not stored_table.has_applied(IdempotencyKey("other"))


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.replace(pairs(spark, (1, "kept")))
    with pytest.raises(PySparkException, match="stopped"):
        stored_table.replace(
            inject_failure(stored_table.read(), "value"), IdempotencyKey("second")
        )
    assert_same_rows(stored_table.read(), [(1, "kept")])
    assert not stored_table.has_applied(IdempotencyKey("second"))


def test_writer_deletes_only_its_own_expired_files(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).replace(pairs(spark, (0, "earlier run")))
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    stored_table = StoredTable(spark, str(tmp_path))
    for step in range(MAX_RETAINED_COMMITS + 2):
        stored_table.replace(pairs(spark, (step, "this run")))
    assert (
        previous_run_dir.exists()
        and len(list((tmp_path / "data").iterdir())) == MAX_RETAINED_COMMITS + 1
    )


def test_expired_command_lists_only_expired_data_from_previous_runs(
    spark, tmp_path, capsys
):
    for step in range(MAX_RETAINED_COMMITS + 3):
        StoredTable(spark, str(tmp_path)).replace(pairs(spark, (step, "x")))
    data_dirs = sorted(map(str, (tmp_path / "data").iterdir()))
    for name in ("not the table's", "stored_commit=000000000009-running"):
        (tmp_path / "data" / name).mkdir()
    assert run("expired", tmp_path) == 0
    assert capsys.readouterr().out.splitlines() == data_dirs[:3]


def test_small_writes_are_compacted_without_rewriting_large_table(spark, tmp_path):
    large_df = spark.range(50_000, numPartitions=1).selectExpr(
        "id AS key", "md5(string(id)) AS value"
    )
    append_table, upsert_table = (
        StoredTable(spark, str(tmp_path / name), ["key"])
        for name in ("appended", "keyed")
    )
    append_table.append(large_df)
    upsert_table.upsert(large_df)
    initial_files = [
        set(stored_table.read().inputFiles())
        for stored_table in (append_table, upsert_table)
    ]
    num_steps = MAX_CHANGE_SETS + 3
    for step in range(num_steps):
        append_table.append(pairs(spark, (-1, "new")))
        changes_df = pairs(spark, (step, None), (step + 1, "new")).coalesce(1)
        upsert_table.upsert(changes_df, delete_where=isnull("value"))

    for stored_table, files in zip((append_table, upsert_table), initial_files):
        assert (
            files < set(stored_table.read().inputFiles())
            and len(stored_table.read().inputFiles()) < MAX_CHANGE_SETS
        )
    assert append_table.read().count() == 50_000 + num_steps
    assert_same_rows(
        upsert_table.read().filter(f"key <= {num_steps} OR value = 'new'"),
        [(num_steps, "new")],
    )


def test_rejects_schema_mismatch_and_concurrent_writer(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.append(pairs(spark))
    assert stored_table.read().isEmpty()
    with pytest.raises(ValueError, match="other columns"):
        stored_table.append(spark.range(1))
    with pytest.raises(FileExistsError):
        CommitLog(spark, str(tmp_path)).commit({})


def test_ledger_ingests_each_file_once(spark, tmp_path):
    payments_df = table(
        spark,
        "payments",
        [payment(1, "2023-01-05"), payment(1, "2023-01-05"), payment(None, None)],
    )
    file_a_df, file_b_df = (
        payments_df.withColumn("file_name", lit(name)) for name in ("a.csv", "b.csv")
    )
    for files_df in (file_a_df, file_a_df.unionByName(file_b_df)):
        ledger = upkeep.CombinedLedger(spark, str(tmp_path))
        ledger.add_ledger(payments_df)
        ledger.add_files(files_df)
    monthly_counts_df = ledger.reconcile().drop("total_paid", "total_refunded")
    assert_same_rows(monthly_counts_df, [(date(2023, 1, 1), 2, 4, 1), (None, 1, 2, 0)])


def test_account_snapshot_merge_is_idempotent(spark, tmp_path):
    old_rows = [
        account(1, months_age=float("nan")),
        account(2, "A"),
        account(2, "B"),
        account(3),
        account(None),
    ]
    new_rows = [
        account(1, months_age=None),
        account(1, months_age=None),
        account(2, "A"),
        account(4),
    ]
    account_table = upkeep.AccountTable(spark, str(tmp_path))
    for rows, snapshot_name in (
        (old_rows, "old"),
        (new_rows, "new"),
        (new_rows, "new"),
    ):
        account_table.merge(table(spark, "vendor_accounts", rows), snapshot_name)
    merged_rows = account_table.table.read().collect()
    expected = [
        (1, "unchanged"),
        (1, "unchanged"),
        (2, "updated"),
        (3, "absent"),
        (4, "inserted"),
    ]
    assert_same_rows(
        [(row.company_id, row.change_kind) for row in merged_rows], expected
    )
    assert account_table.vendorless.read().count() == 1

    account_table.merge(table(spark, "vendor_accounts", new_rows), "sent again")
    assert_same_rows(
        account_table.table.read().drop("change_kind"),
        [row[:-1] for row in merged_rows],
    )


def test_incremental_features_match_full_recompute_across_batches_and_replays(
    spark, tmp_path
):
    rows = [
        payment(1, "2023-05-01", None),
        payment(2, "2023-01-01", 5, 1),
        payment(1, "2021-01-01", -3, 2, True),
    ]
    rows += [payment(1, "2024-01-01", None, ff_id=None), payment(3, "2022-02-02")]
    for batch_name, batch_rows in (
        ("a", rows[:2]),
        ("b", rows[2:3]),
        ("a", rows[:2]),
        ("c", rows[3:]),
    ):
        feature_table = upkeep.LifetimeFeatures(spark, str(tmp_path))
        feature_table.apply(table(spark, "payments", batch_rows), batch_name)
    expected_df = features.compute_features(
        table(spark, "payments", rows),
        features.lifetime_feature_exprs(),
        features.date_range_exprs(),
    )
    assert_same_rows(feature_table.read(), expected_df)


def test_collateral_publish_is_idempotent_and_recovers_from_failure(spark, tmp_path):
    def make_collateral_df(*rows):
        return create_small_df(spark, rows, "company_id long, collateral_percent int")

    collateral_table = upkeep.CollateralTable(spark, str(tmp_path))
    collateral_table.publish(
        make_collateral_df((1, 10), (2, 20), (3, 30), (4, 40)), "january"
    )
    current_df = make_collateral_df((1, 15), (2, 10), (3, 30), (5, 50))
    with pytest.raises(PySparkException, match="stopped"):
        collateral_table.publish(
            inject_failure(current_df.repartition(2), "collateral_percent"), "june"
        )
    assert collateral_table.table.read().count() == 4
    collateral_table.publish(current_df, "june")
    collateral_table.publish(current_df, "june")
    expected = [
        (1, 10, 15, "raised"),
        (2, 20, 10, "lowered"),
        (3, 30, 30, "same"),
        (4, 40, 40, "carried"),
    ]
    assert_same_rows(
        collateral_table.changes("june"), [*expected, (5, None, 50, "new")]
    )


def test_rerunning_one_month_overwrites_only_that_snapshot(spark, tmp_path):
    def backfill(amount, start_month, end_month):
        payments_df = table(
            spark, "payments", [payment(1, "2022-12-01", amount, loaded="2022-12-02")]
        )
        return upkeep.backfill_monthly_features(
            payments_df,
            str(tmp_path),
            date(2023, start_month, 1),
            date(2023, end_month, 1),
        )

    backfill(10, 1, 3)
    snapshots_df = backfill(99, 2, 2).select(
        month("snapshot_date"), "total_payment_usd"
    )
    assert sorted(map(tuple, snapshots_df.collect())) == [(1, 10), (2, 99), (3, 10)]
    remaining_df = upkeep.backfill_monthly_features(
        table(spark, "payments", []), str(tmp_path), *[date(2023, 3, 1)] * 2
    )
    assert sorted(row.snapshot_date.month for row in remaining_df.collect()) == [1, 2]
