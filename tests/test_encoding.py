"""Tests for one-hot encoding and the feature contract."""

import json

import pytest

from holdback.config import BASIC_WINDOWS, TRUE_WINDOWS
from holdback.operators.contract import FeatureContract
from holdback.operators.encoding import (
    Vocabulary,
    active_indicator_name,
    indicator_array,
    one_hot_encode,
)
from holdback.operators.feature_tables import scoring_table
from holdback.sources.sinks import write_table
from tests.support import account, index_by_key, payment, table

EDGE_CASE_CATEGORIES = [
    "Florist",
    "florist",
    "FLORIST",
    "Florist ",
    "Florist_2",
    "a.b",
    "a,b",
    "`a b`",
    "NaN",
    "",
    "写真",
    "ß",
    "SS",
]


def make_accounts_df(spark, company_types):
    return table(
        spark,
        "vendor_accounts",
        [
            account(company_id, company_type)
            for company_id, company_type in enumerate(company_types)
        ],
    )


def test_levels_are_sorted_by_code_point_with_null_last(spark):
    vocabulary = Vocabulary.fit(
        make_accounts_df(spark, ["b", "\U0001f3b5", "nan", "～", "B", "b"])
    )
    assert [
        indicator.level for indicator in vocabulary.indicators_of("company_type")
    ] == ["B", "b", "～", "\U0001f3b5", None]
    assert [indicator.name for indicator in vocabulary.indicators][-2:] == [
        "MEMBER_SEGMENT_ATV_S1",
        "MEMBER_SEGMENT_ATV_nan",
    ]


def test_edge_case_categories_get_unique_writable_columns(spark, tmp_path):
    company_types = [*EDGE_CASE_CATEGORIES, None, "nan"]
    accounts_df = make_accounts_df(spark, company_types)
    indicators = Vocabulary.fit(accounts_df).indicators_of("company_type")
    stored_df = write_table(
        one_hot_encode(accounts_df, indicators), str(tmp_path), "encoded"
    )
    rows = index_by_key(
        stored_df.select(
            "company_id", active_indicator_name(indicators), indicator_array(indicators)
        )
    )
    for company_id, company_type in enumerate(company_types):
        assert (
            rows[company_id][1]
            == f"COMPANY_TYPE_{'nan' if company_type is None else company_type}"
        )
        assert sum(rows[company_id][2]) == 1


def test_scoring_table_uses_training_vocabulary(spark):
    contract = FeatureContract.fit(make_accounts_df(spark, ["A", "gone"]))
    fresh_accounts_df = table(
        spark,
        "fresh_accounts",
        [account(1, "A"), account(2, "unseen"), account(3, None)],
    )
    payments_df = table(
        spark,
        "payments",
        [*(payment(v, "2024-01-01") for v in (1, 2, 3, 4)), payment(1, "2024-02-01")],
    )
    scoring_df = scoring_table(payments_df, fresh_accounts_df, contract)
    assert scoring_df.columns[: len(contract.columns)] == contract.columns
    indicators_df = scoring_df.select(
        "company_id", indicator_array(contract.vocabulary.indicators_of("company_type"))
    )
    assert dict(indicators_df.collect()) == {
        1: [1, 0, 0],
        2: [0, 0, 0],
        3: [0, 0, 1],
        4: [None, 0, None],
    }


def test_save_overwrites_existing_contract(spark, tmp_path):
    FeatureContract.fit(make_accounts_df(spark, ["old"]), BASIC_WINDOWS).save(
        spark, str(tmp_path)
    )
    contract = FeatureContract.fit(
        make_accounts_df(spark, EDGE_CASE_CATEGORIES), TRUE_WINDOWS
    )
    contract.save(spark, str(tmp_path))
    assert FeatureContract.load(spark, str(tmp_path)) == contract
    assert len(contract.numeric_features) == 37 and "company_id" not in contract.inputs


def test_load_rejects_contract_with_mismatched_columns(spark, tmp_path):
    document = {
        "columns": ["company_id", "retired"],
        "recent_days": 90,
        "trailing_windows": [],
        "categories": {},
    }
    (tmp_path / "features.json").write_text(json.dumps(document))
    with pytest.raises(ValueError, match="train again"):
        FeatureContract.load(spark, str(tmp_path))


def test_vocabulary_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="category levels"):
        Vocabulary.fit(
            spark.range(20_000).selectExpr("id AS company_type"), ["company_type"]
        )
