import math
from collections import Counter

import pytest

from holdback.llm import queries
from holdback.llm.binomial import upper_bound
from holdback.llm.quality import RiskLimit, calibrate
from holdback.sources.small import create_small_df
from tests.llm.support import (
    make_corpus_df,
    data_dir,
    read_fixture_rows,
    to_sorted_tuples,
    make_edge_case_rows,
    prose,
    split_words,
)

BASE_SIGNAL_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_base_signals(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 1), (0, 59), (3, 100), (40, 41), (120, 900)]
)
def test_binomial_tail_at_upper_bound_equals_significance_level(events, trials):
    rate = upper_bound(events, trials, 0.05)
    tail_probability = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert tail_probability == pytest.approx(0.05)


def test_upper_bound_edge_cases():
    assert upper_bound(0, 0, 0.05) == upper_bound(5, 5, 0.05) == 1
    assert upper_bound(10**6, 10**8, 0.025) == pytest.approx(
        0.01 + 1.96 * math.sqrt(0.01 * 0.99 / 10**8), rel=1e-5
    )


def test_unlabeled_edge_case_rows_fall_back_to_base_rules(spark):
    rows = [
        *make_edge_case_rows(),
        (30, "a b\n\n\na b\r\na b\n \n \n<a> b"),
        (31, "go " * 50),
    ]
    rows += [(32, prose(9, 49)), (33, prose(9, 50))]
    docs_df = make_corpus_df(spark, rows)
    rules = calibrate(
        docs_df,
        make_labels_df(spark, [(None, 1), (20, None), (21, 0), (21, 1), (999, 1)]),
    )
    expected = [
        (*signals, not signals[-1])
        for signals in (compute_expected_base_signals(*row) for row in rows)
    ]
    assert to_sorted_tuples(
        rules.judge(docs_df).select(*BASE_SIGNAL_COLUMNS, "kept").collect()
    ) == to_sorted_tuples(expected)
    passing_rows = [
        row
        for row in docs_df.collect()
        if not compute_expected_base_signals(row.doc_id, row.text)[-1]
    ]
    assert to_sorted_tuples(rules.keep(docs_df).collect()) == to_sorted_tuples(
        passing_rows
    )


def test_each_stratum_uses_only_cutoffs_supported_by_its_labels(spark):
    """Pipe-separated words indicate low quality, except in the tables stratum, where 20% of good texts have them."""
    rows, labels = [], []
    strata = [
        ("en", 300, 0, 150),
        (None, 300, 0, 150),
        ("tables", 240, 60, 5),
        ("few", 9, 0, 5),
    ]
    for lang, n_good, n_good_with_pipes, n_low_quality in strata:
        for quality, separator in (
            [(1, " ")] * n_good
            + [(1, "| ")] * n_good_with_pipes
            + [(0, "| ")] * n_low_quality
        ):
            labels.append((len(rows), quality))
            rows.append((len(rows), prose(len(rows)).replace(" ", separator), lang))
    docs_df = make_corpus_df(spark, rows)
    rules = calibrate(docs_df, make_labels_df(spark, labels))

    rejection_reasons = {
        row.doc_id: row.reason
        for row in rules.judge(docs_df).filter("NOT kept").collect()
    }
    assert rejection_reasons == {
        i: "symbols"
        for i, quality in labels
        if not quality and rows[i][2] in ("en", None)
    }
    calibration_by_stratum = {row.stratum: row for row in rules.cutoffs.collect()}
    assert set(calibration_by_stratum) == {'["en"]', "[null]", '["tables"]'}
    assert (
        calibration_by_stratum['["tables"]'].cutoffs["symbols"]
        > calibration_by_stratum['["en"]'].cutoffs["symbols"]
    )
    for row in calibration_by_stratum.values():
        assert row.risk_bound == pytest.approx(
            upper_bound(row.n_rejected, row.n_good, 0.05 / 4)
        )
        assert row.risk_bound <= 0.05


def test_empty_corpus(spark):
    docs_df = make_corpus_df(spark, [])
    assert (
        calibrate(docs_df, make_labels_df(spark, []), RiskLimit(strata=()))
        .keep(docs_df)
        .collect()
        == []
    )


def test_query_matches_reference_signals_and_limits_false_rejections(spark):
    rows = queries.quality_rules(spark, data_dir("sf0.01")).collect()
    expected = [
        compute_expected_base_signals(row["doc_id"], row["text"])
        for row in read_fixture_rows("documents", "sf0.01")
    ]
    assert to_sorted_tuples(
        row[: len(BASE_SIGNAL_COLUMNS)] for row in rows
    ) == to_sorted_tuples(expected)
    good_ids = {
        row["doc_id"] for row in read_fixture_rows("labels", "sf0.01") if row["quality"]
    }
    rejected_ids = {row.doc_id for row in rows if not row.kept and not row.base_failed}
    assert len(rejected_ids) > 20 and len(rejected_ids & good_ids) <= 0.05 * len(
        good_ids
    )
