"""Input reconciliation reporting for records excluded from a run on CSV exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from holdback.config import DEFAULT_CUTOFF
from holdback.functions.times import TimestampLike
from holdback.operators.reconciliation import (
    ACCOUNTS,
    PAYMENTS,
    REJECTED,
    UNDATED,
    reconcile_inputs,
)
from holdback.sources.inputs import RunInputs
from holdback.sources.sinks import Report, collect_report
from holdback.sources.small import collect_small, create_small_df

log = logging.getLogger(__name__)


def account_for_inputs(
    inputs: RunInputs, *run_types: str, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> DataFrame:
    """Return reconciliation counts for the given run types, logging a warning for rejected or undated records."""
    rejected_by_source = {
        PAYMENTS: inputs.rejected_payments,
        ACCOUNTS: inputs.rejected_accounts,
    }
    counts_df = reconcile_inputs(
        inputs.payments, inputs.accounts, rejected_by_source, run_types, cutoff
    )
    rows = sorted(collect_small(counts_df, "input outcomes"))
    for source, outcome, record_count in sorted(
        {row[1:4] for row in rows if row.outcome in (REJECTED, UNDATED)}
    ):
        log.warning(
            "%s: %s %s records are left out", source, f"{record_count:,}", outcome
        )
    return create_small_df(counts_df.sparkSession, rows, counts_df.schema)


def build_input_report(
    inputs: RunInputs, run_type: str, cutoff: TimestampLike = DEFAULT_CUTOFF
) -> Report:
    """Build the ``inputs`` section of a run report. Table-only runs skip it to avoid an extra ledger scan."""
    return (
        collect_report({"inputs": account_for_inputs(inputs, run_type, cutoff=cutoff)})
        if inputs.from_files
        else {}
    )
