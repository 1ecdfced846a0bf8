"""Quality filters with thresholds calibrated to bound the false rejection rate.

Two fixed base rules reject texts that are too short or mostly repetition. Every other rule caps a ratio, and its
threshold is learned from labels in two steps:

1. A tuning split, pooled across all strata, proposes the threshold with the fewest errors for each rule. Relaxing
   all thresholds incrementally gives a schedule of candidates.
2. The remaining labels form the holdout set. Each stratum tests the candidates from loosest to strictest for as
   long as the exact binomial upper bound on its false rejection rate stays within the limit.

Fixed-sequence testing needs no correction within a stratum, and the significance level is split across strata
(Bonferroni). So, at the stated confidence, no stratum loses more than the stated fraction of its good documents
that pass the base rules, provided that the labeled documents are a random sample of that stratum.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline_outer,
    lit,
    pmod,
    posexplode,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from holdback.llm.binomial import upper_bound
from holdback.llm.sieve import apply_bloom_filter
from holdback.llm.tasks import (
    Batches,
    map_batches,
    materialize_to_parquet,
    text_or_empty,
)
from holdback.llm.text_signals import SIGNALS, compute_text_signals
from holdback.operators.skew import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Each rule caps the ratio of two signals: (numerator, denominator).
RATIO_RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "n_letters"),
    "exclamations": ("n_exclamations", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
}

_THRESHOLD_GRID_SIZE = 200
_THRESHOLD_STEPS = 10
_TUNING_SPLIT_MODULUS = 3
_CUTOFFS_SCHEMA = "stratum string, n_good bigint, n_rejected bigint, risk_bound double, cutoffs map<string,double>"


@dataclass(frozen=True)
class RiskLimit:
    """Maximum ``false_rejection`` rate for good documents, holding jointly across ``strata`` at ``confidence``."""

    false_rejection: float = 0.05
    confidence: float = 0.95
    strata: tuple[str, ...] = ("lang",)

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )


@dataclass(frozen=True)
class QualityRules:
    """Calibrated rules. ``cutoffs`` holds thresholds and holdout statistics for each stratum with enough labels.

    Other strata use only the base rules. Null is treated as its own stratum. Each row is evaluated on its own text,
    regardless of its id, and an empty or null text fails the base rules.
    """

    cutoffs: DataFrame
    strata: tuple[str, ...]

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, signals, ``base_failed``, ``kept`` and first failed rule as ``reason``."""
        return self._verdicts(docs).select(
            "doc_id", *SIGNALS, "base_failed", "kept", "reason"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass all rules, unchanged."""
        return self._verdicts(docs).filter("kept").select("row.*")

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        signals_df = lookup_join(
            _with_quality_signals(docs, self.strata),
            self.cutoffs.select("stratum", "cutoffs"),
            "stratum",
            "left",
        )
        violations = [
            when(_rule_ratio(rule) > try_element_at("cutoffs", lit(rule)), rule)
            for rule in RATIO_RULES
        ]
        reason = coalesce(when(col("base_failed"), "base"), *violations)
        return signals_df.withColumns({"reason": reason, "kept": reason.isNull()})


def calibrate(
    docs: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> QualityRules:
    """Calibrate thresholds on all labeled documents. ``labels`` has ``doc_id`` and ``quality`` (1 means good).

    Labels with a null id or value are ignored. A document is good if any of its labels is 1, and duplicate rows
    count once.
    """
    doc_labels = labels.select(
        col("doc_id").cast("bigint"), (col("quality").cast("int") == 1).alias("good")
    )
    doc_labels = doc_labels.dropna().groupBy("doc_id").agg(F.max("good").alias("good"))
    # Prefilter to skip unlabeled documents, and compute signals before the join to avoid shuffling the text.
    labeled_docs = apply_bloom_filter(
        docs, doc_labels, xxhash64(col("doc_id").cast("bigint"))
    )
    examples = (
        _with_quality_signals(labeled_docs, limit.strata)
        .drop("row")
        .join(doc_labels, "doc_id")
        .distinct()
    )
    examples = materialize_to_parquet(examples, "labelled").filter(~col("base_failed"))

    is_tuning = pmod(xxhash64("doc_id"), _TUNING_SPLIT_MODULUS) == 0
    schedule = _build_cutoff_schedule(_propose_cutoffs(examples.filter(is_tuning)))
    rejection_counts = [
        count_if(greatest(*[_rule_ratio(rule) > step[rule] for rule in RATIO_RULES]))
        for step in schedule
    ]
    holdout = examples.filter(~is_tuning & col("good")).groupBy("stratum")
    holdout_stats = materialize_to_parquet(
        holdout.agg(
            count("*").alias("n_good"), array(*rejection_counts).alias("rejected")
        ),
        "evidence",
    )
    alpha = (1 - limit.confidence) / max(1, holdout_stats.count())
    cutoffs = map_batches(
        holdout_stats,
        partial(_select_cutoffs_within_limit, schedule, limit.false_rejection, alpha),
        _CUTOFFS_SCHEMA,
    )
    return QualityRules(cutoffs, limit.strata)


def _with_quality_signals(docs: DataFrame, strata: tuple[str, ...]) -> DataFrame:
    stratum = to_json(array(*[col(name).cast("string") for name in strata]))
    df = docs.select(
        col("doc_id").cast("bigint"), stratum.alias("stratum"), struct("*").alias("row")
    )
    # Unpack with a generator so that the optimizer does not recompute the signals when filtering on them.
    df = df.select(
        "*", inline_outer(array(compute_text_signals(df, text_or_empty("row.text"))))
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return df.withColumn(
        "base_failed",
        (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RATIO_RULES[rule]
    return col(numerator) / greatest(denominator, lit(1))


def _propose_cutoffs(examples: DataFrame) -> dict[str, float]:
    """Return the median error-minimizing grid cutoff per rule, or 1 if no cutoff beats disabling the rule."""
    bins = array(
        *[ceil(_rule_ratio(rule) * _THRESHOLD_GRID_SIZE) for rule in RATIO_RULES]
    )
    by_bin = examples.select("good", posexplode(bins).alias("rule", "level")).groupBy(
        "rule", "level"
    )
    bad_minus_good = np.zeros((len(RATIO_RULES), _THRESHOLD_GRID_SIZE + 1), np.int64)
    for rule, bin_index, net_count in by_bin.agg(
        F.sum(when(col("good"), -1).otherwise(1))
    ).collect():
        bad_minus_good[rule, bin_index] = net_count

    proposals = {}
    for rule, errors in zip(RATIO_RULES, bad_minus_good.cumsum(axis=1), strict=True):
        best_bins = np.flatnonzero(errors == errors.min())
        proposals[rule] = (
            1.0
            if best_bins[-1] == _THRESHOLD_GRID_SIZE
            else int(best_bins[len(best_bins) // 2]) / _THRESHOLD_GRID_SIZE
        )
    return proposals


def _build_cutoff_schedule(proposals: dict[str, float]) -> list[dict[str, float]]:
    """Return cutoff sets from loosest to strictest, in shrinking steps that end at the proposed cutoffs."""
    slacks = [
        (step / _THRESHOLD_STEPS) ** 2 for step in reversed(range(_THRESHOLD_STEPS))
    ]
    return [
        {rule: cutoff + (1 - cutoff) * slack for rule, cutoff in proposals.items()}
        for slack in slacks
    ]


def _select_cutoffs_within_limit(
    ladder: list[dict[str, float]], limit: float, error: float, batches: Batches
) -> Batches:
    for batch in batches:
        for row in batch.to_pylist():
            bounds = [
                upper_bound(n_rejected, row["n_good"], error)
                for n_rejected in row["rejected"]
            ]
            step = (
                next(
                    (step for step, bound in enumerate(bounds) if bound > limit),
                    len(ladder),
                )
                - 1
            )
            if step >= 0:
                yield pa.record_batch(
                    {
                        "stratum": [row["stratum"]],
                        "n_good": [row["n_good"]],
                        "n_rejected": [row["rejected"][step]],
                        "risk_bound": [bounds[step]],
                        "cutoffs": pa.array(
                            [ladder[step]], pa.map_(pa.string(), pa.float64())
                        ),
                    }
                )
