"""Transactional Parquet tables that jobs can update safely across failures and reruns.

Each write goes to a new subfolder (a part), and a small commit file then lists the parts that make up the table.
Readers use the latest commit, so they never see a partial write. A table supports only one writer at
a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit, row_number, struct
from pyspark.sql.types import StructType

from holdback.columns import TOTAL_TYPE
from holdback.functions.numbers import money_sum, null_to_zero
from holdback.functions.times import month_start
from holdback.operators.skew import (
    exceeds_broadcast_limit,
    prefilter_by_keys,
    null_safe_join,
)
from holdback.sources.files import HadoopFolder, join_path
from holdback.sources.scratch import materialize

# Number of recent commits whose files are retained for in-flight readers.
MAX_RETAINED_COMMITS = 5
# Number of similarly sized parts that can accumulate before they are compacted.
MAX_CHANGE_SETS = 8
# Appended parts of at least this size are excluded from size-tiered compaction.
COMPACTION_TARGET_BYTES = 64 << 30

_COMMIT = "stored_commit"
_MONTH = "stored_month"
_DELETED = "stored_deleted"


class IdempotencyKey(NamedTuple):
    """Identifies a write so that it is applied only once. Sequence numbers must increase for each source."""

    source: str
    sequence: int = 0


class CommitLog:
    """A log of numbered JSON commits in ``<folder>/_commits``. The latest commit is the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = HadoopFolder(spark, join_path(folder, "_commits"))

    def latest(self) -> dict:
        """Return the latest commit, or an empty dict if there is none."""
        return next(iter(self.recent(1)), {})

    def recent(self, count: int) -> list[dict]:
        """Return the last ``count`` commits, oldest first."""
        names = [name for name in self._folder.names() if name.endswith(".json")]
        return [self._folder.read_json(name) for name in names[-count:]]

    def commit(self, previous: dict, **changes: object) -> dict:
        """Publish the next commit after ``previous``. Fail if a concurrent writer has already published it."""
        version = previous.get("number", 0) + 1
        new_commit = {**previous, **changes, "number": version}
        self._folder.publish_json(f"{version:012d}.json", new_commit)
        self._folder.discard_own(
            keep={
                f"{version - offset:012d}.json"
                for offset in range(MAX_RETAINED_COMMITS)
            }
        )
        return new_commit


class StoredTable:
    """A table with atomic ``append``, ``upsert`` and ``replace``.

    Each takes an optional ``IdempotencyKey``, which is recorded in the same commit; a write whose key has already
    been applied is skipped. ``keys``, ``partition_by`` and ``by_month_of`` are needed only for writing.
    ``by_month_of`` names a date or timestamp column whose month is used as a hidden partition column.

    Small writes are merged by size-tiered compaction, so a row is rewritten a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        by_month_of: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._keys = list(keys)
        self._partition_by = [_MONTH] if by_month_of else list(partition_by)
        self._by_month_of = by_month_of
        self._log = CommitLog(spark, folder)
        self._data = HadoopFolder(spark, join_path(folder, "data"))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._log.latest())

    def has_applied(self, idempotency_key: IdempotencyKey) -> bool:
        """Return whether this key, or a later one from the same source, has been committed."""
        return _is_already_applied(self._log.latest(), idempotency_key)

    def last_applied(self, source: str) -> int:
        """Return the last committed sequence number for a source, or -1 if there is none."""
        return self._log.latest().get("applied", {}).get(source, -1)

    def notes(self) -> dict:
        """Return the metadata committed with the latest upsert."""
        return self._log.latest().get("notes", {})

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the latest snapshot. For a table written with ``by_month_of``, ``months`` selects the partitions."""
        state = self._log.latest()
        if not state:
            raise FileNotFoundError(f"no table has been stored in {self._folder}")
        return self._resolve(state, months)

    def expired_parts(self) -> list[str]:
        """List data folders that are safe to delete because no retained commit or in-progress write uses them.

        A writer cleans up only its own files, so these are orphans from earlier runs.
        """
        next_commit_prefix = _partition_prefix(self._log.latest().get("number", 0) + 1)
        parts = {
            name
            for name in self._data.names()
            if name.startswith(_COMMIT) and name < next_commit_prefix
        }
        return [
            join_path(self._data.path, name)
            for name in sorted(parts - self._kept_parts())
        ]

    def with_stored(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add a ``stored`` struct with the current values of ``columns`` for each row's key, or null for new keys."""
        state = self._log.latest()
        current_df = self._resolve(state) if state else df.limit(0)
        if exceeds_broadcast_limit(current_df):
            df = materialize(df)
            current_df = prefilter_by_keys(current_df, df, self._keys)
        stored_df = current_df.select(*self._keys, struct(*columns).alias("stored"))
        return null_safe_join(df, stored_df, self._keys, "left")

    def accumulate(
        self,
        increments: DataFrame,
        counts: Sequence[str],
        money: Sequence[str],
        highest: Sequence[str] = (),
        lowest: Sequence[str] = (),
    ) -> DataFrame:
        """Merge increments with the stored values and return the updated rows, ready for an upsert.

        ``counts`` and ``money`` are added to the stored values, treating nulls as 0. ``highest`` and ``lowest`` keep
        the maximum and minimum. A key may have any number of increments, and column order is preserved.
        """
        aggregated_df = increments.groupBy(*self._keys).agg(
            *[F.sum(name).alias(name) for name in counts],
            *[money_sum(name).alias(name) for name in money],
            *[F.max(name).alias(name) for name in highest],
            *[F.min(name).alias(name) for name in lowest],
        )
        stored = col("stored")
        update_exprs = {
            **{
                name: null_to_zero(name) + null_to_zero(stored[name]) for name in counts
            },
            **{
                name: (null_to_zero(name) + null_to_zero(stored[name])).cast(TOTAL_TYPE)
                for name in money
            },
            **{name: greatest(name, stored[name]) for name in highest},
            **{name: least(name, stored[name]) for name in lowest},
        }
        columns = [name for name in increments.columns if name in aggregated_df.columns]
        return (
            self.with_stored(aggregated_df, list(update_exprs))
            .withColumns(update_exprs)
            .select(*columns)
        )

    def append(
        self,
        df: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        shrink: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows to a table without keys. If given, ``shrink`` compacts the existing rows every few appends."""
        state = self._log.latest()
        if _is_already_applied(state, idempotency_key):
            return
        retained_parts = state.get("base", [])
        if shrink and len(retained_parts) > MAX_CHANGE_SETS:
            df, retained_parts = shrink(self._resolve(state)).unionByName(df), []
        elif not shrink and (
            parts_to_compact := _select_parts_to_compact(
                state, retained_parts, COMPACTION_TARGET_BYTES
            )
        ):
            df = (
                self._resolve(state | {"base": parts_to_compact})
                .unionByName(df)
                .hint("rebalance")
            )
            retained_parts = [
                part for part in retained_parts if part not in parts_to_compact
            ]
        self._commit(
            state, df, idempotency_key, [*retained_parts, self._write(state, df)], []
        )

    def replace(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        state = self._log.latest()
        if not _is_already_applied(state, idempotency_key):
            self._commit(state, df, idempotency_key, [self._write(state, df)], [])

    def upsert(
        self,
        df: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        delete_where: Column | None = None,
        **notes: object,
    ) -> None:
        """Insert, update or delete rows by key. Keys must be unique in ``df`` and are matched null-safely.

        Rows are written as a change set (merge-on-read). Change sets are compacted into the base once there are
        at least ``MAX_CHANGE_SETS`` and they total half its size. ``notes`` is metadata committed with the rows.
        """
        if not self._keys:
            raise ValueError(f"the table in {self._folder} needs keys for an upsert")
        state = self._log.latest()
        if _is_already_applied(state, idempotency_key):
            return
        base = state.get("base", [])
        changes = state.get("changes", [])
        changes_df = df.withColumn(
            _DELETED,
            lit(False) if delete_where is None else delete_where.eqNullSafe(True),
        )
        if (
            not state
            or len(changes) >= MAX_CHANGE_SETS
            and 2 * _total_size_bytes(state, changes) >= _total_size_bytes(state, base)
        ):
            merged_df = _apply_changes(
                self._resolve(state) if state else df.limit(0), changes_df, self._keys
            )
            base = [self._write(state, merged_df)]
            changes = []
        else:
            if parts_to_compact := _select_parts_to_compact(state, changes):
                prior_df = null_safe_join(
                    self._latest_changes(state, parts_to_compact),
                    df,
                    self._keys,
                    "left_anti",
                )
                changes_df = prior_df.select(*changes_df.columns).unionByName(
                    changes_df
                )
                changes = changes[: -len(parts_to_compact)]
            changes = [*changes, self._write(state, changes_df)]
        self._commit(state | {"notes": notes}, df, idempotency_key, base, changes)

    def _write(self, state: dict, df: DataFrame) -> str:
        schema_string = df.drop(_DELETED).schema.simpleString()
        if (
            state
            and StructType.fromJson(state["schema"]).simpleString() != schema_string
        ):
            raise ValueError(
                f"the table in {self._folder} has other columns than {schema_string}"
            )
        if self._by_month_of:
            df = df.withColumn(_MONTH, month_start(col(self._by_month_of)))
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        part = self._data.reserve(_partition_prefix(state.get("number", 0) + 1))
        df.write.partitionBy(*self._partition_by).parquet(
            join_path(self._data.path, part)
        )
        return part

    def _commit(
        self,
        state: dict,
        df: DataFrame,
        idempotency_key: IdempotencyKey | None,
        base: list[str],
        changes: list[str],
    ) -> None:
        applied = state.get("applied", {}) | (
            {idempotency_key.source: idempotency_key.sequence}
            if idempotency_key
            else {}
        )
        sizes = {
            part: _total_size_bytes(state, [part]) or self._data.size(part)
            for part in (*base, *changes)
        }
        metadata = {"schema": df.schema.jsonValue(), "keys": self._keys}
        self._log.commit(
            state, **metadata, base=base, changes=changes, sizes=sizes, applied=applied
        )
        self._data.discard_own(keep=self._kept_parts())

    def _kept_parts(self) -> set[str]:
        return {
            part
            for state in self._log.recent(MAX_RETAINED_COMMITS)
            for part in (*state["base"], *state["changes"])
        }

    def _resolve(
        self, state: dict, months: Collection[date] | None = None
    ) -> DataFrame:
        columns = StructType.fromJson(state["schema"]).names
        snapshot_df = self._scan(state, state["base"], months).select(*columns)
        if state["changes"]:
            snapshot_df = _apply_changes(
                snapshot_df,
                self._latest_changes(state, state["changes"], months),
                state["keys"],
            )
        return snapshot_df

    def _latest_changes(
        self, state: dict, parts: list[str], months: Collection[date] | None = None
    ) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*state["keys"]).orderBy(desc(_COMMIT))
        )
        return (
            self._scan(state, parts, months)
            .withColumn("_age", recency_rank)
            .filter("_age = 1")
        )

    def _scan(
        self, state: dict, parts: list[str], months: Collection[date] | None
    ) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        schema = (
            schema.add(_COMMIT, "string").add(_MONTH, "date").add(_DELETED, "boolean")
        )
        paths = [join_path(self._data.path, part) for part in parts]
        df = (
            self._spark.read.schema(schema)
            .option("basePath", self._data.path)
            .parquet(*paths)
        )
        return df if months is None else df.filter(col(_MONTH).isin(list(months)))


def _partition_prefix(version: int) -> str:
    return f"{_COMMIT}={version:012d}"


def _total_size_bytes(state: dict, parts: Sequence[str]) -> int:
    return sum(state.get("sizes", {}).get(part, 0) for part in parts)


def _select_parts_to_compact(
    state: dict, parts: list[str], target_bytes: float = float("inf")
) -> list[str]:
    """Return the longest run of newest parts in which no part exceeds half the run's total size.

    Parts of ``target_bytes`` or more are skipped. Return an empty list if no such run has ``MAX_CHANGE_SETS`` parts.
    """
    parts = [part for part in parts if _total_size_bytes(state, [part]) < target_bytes]
    runs = (parts[start:] for start in range(len(parts) - MAX_CHANGE_SETS + 1))
    return next(
        (
            run
            for run in runs
            if all(
                2 * _total_size_bytes(state, [part]) <= _total_size_bytes(state, run)
                for part in run
            )
        ),
        [],
    )


def _is_already_applied(state: dict, idempotency_key: IdempotencyKey | None) -> bool:
    return (
        idempotency_key is not None
        and state.get("applied", {}).get(idempotency_key.source, -1)
        >= idempotency_key.sequence
    )


def _apply_changes(
    base_df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    upserts_df = changes.filter(~col(_DELETED).eqNullSafe(True)).select(
        *base_df.columns
    )
    return null_safe_join(
        base_df, changes.select(*keys), keys, "left_anti"
    ).unionByName(upserts_df)
