"""DuckDB reference SQL for the queries in ``accounts``."""

from holdback.columns import ACCOUNT_NUMERIC_COLUMNS, VENDOR_ID
from holdback.operators.features import get_payment_feature_names
from holdback.plans.ledger_sql import PAYMENT_HISTORY

NUMERIC_COLUMNS = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in ACCOUNT_NUMERIC_COLUMNS
)


def with_accounts(vendor_query: str, accounts_table: str) -> str:
    """Return SQL that left-joins a per-vendor query to the attributes in an account table."""
    return f"""(
    SELECT v.*, {NUMERIC_COLUMNS}, company_type, member_segment_atv, a.company_id IS NOT NULL AS has_account
    FROM ({vendor_query}) v LEFT JOIN {accounts_table} a ON a.company_id = v.company_id)
    """


def is_known_level(column: str) -> str:
    """Return a SQL predicate that is true if the column is null or its value appears in the training accounts."""
    return f"({column} IS NULL OR {column} IN (SELECT {column} FROM vendor_accounts WHERE {column} IS NOT NULL))"


def training_levels(column: str) -> str:
    """Return a subquery for a column's sorted training levels, with 'nan' appended to represent null."""
    return f"""(SELECT list_append(list(DISTINCT {column} ORDER BY {column}), 'nan')
                FROM vendor_accounts WHERE {column} <> 'nan')"""


def _indicator(column: str) -> str:
    indicator_name = f"'{column.upper()}_' || coalesce({column}, 'nan')"
    return f"CASE WHEN has_account AND ({is_known_level(column)} OR {column} = 'nan') THEN {indicator_name} END"


INDICATOR_COLUMNS = f"{_indicator('company_type')} AS type_indicator, {_indicator('member_segment_atv')} AS segment_indicator"
TRAINING_LEVELS = f"(SELECT {training_levels('company_type')} AS types, {training_levels('member_segment_atv')} AS segments)"

_SCORED_VENDORS = with_accounts(
    f"SELECT DISTINCT company_id FROM {PAYMENT_HISTORY} WHERE company_id IS NOT NULL",
    "fresh_accounts",
)

ACCOUNT_ATTRIBUTES = f"""
SELECT company_id, {NUMERIC_COLUMNS}, company_type, member_segment_atv, no_of_employees FROM vendor_accounts
"""

ONE_HOT_ENCODE = f"""
SELECT company_id, {NUMERIC_COLUMNS},
       [(each = coalesce(company_type, 'nan'))::INT FOR each IN types] AS type_flags,
       [(each = coalesce(member_segment_atv, 'nan'))::INT FOR each IN segments] AS segment_flags
FROM vendor_accounts, {TRAINING_LEVELS}
"""

FEATURE_CONTRACT = f"""
WITH blocks(block, source_column, entries) AS (
    SELECT 1, NULL, {[VENDOR_ID, *get_payment_feature_names(), *ACCOUNT_NUMERIC_COLUMNS]}
    UNION ALL SELECT 2, 'company_type', {training_levels("company_type")}
    UNION ALL SELECT 3, 'member_segment_atv', {training_levels("member_segment_atv")})
SELECT (row_number() OVER (ORDER BY block, place))::INT AS ordinal,
       concat(upper(source_column) || '_', entry) AS column_name, source_column,
       if(block > 1, nullif(entry, 'nan'), NULL) AS category
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM blocks)
"""


def _aligned_flags(column: str, train_levels: str, fresh_levels: str) -> str:
    return f"""[CASE WHEN has_account THEN (each = coalesce({column}, 'nan'))::INT
                     WHEN each <> 'nan' AND NOT list_contains({fresh_levels}, each) THEN 0 END FOR each IN {train_levels}]"""


ALIGN_TO_CONTRACT = f"""
SELECT company_id, {_aligned_flags("company_type", "types", "fresh_types")} AS type_flags,
       {_aligned_flags("member_segment_atv", "segments", "fresh_segments")} AS segment_flags
FROM {_SCORED_VENDORS}, {TRAINING_LEVELS},
     (SELECT coalesce(list(DISTINCT company_type), []) AS fresh_types,
             coalesce(list(DISTINCT member_segment_atv), []) AS fresh_segments FROM fresh_accounts)
"""

ACTIVE_CATEGORY = f"SELECT company_id, {INDICATOR_COLUMNS} FROM {_SCORED_VENDORS}"

ACCOUNT_SNAPSHOT_MERGE = f"""
WITH earlier AS (SELECT * REPLACE ({NUMERIC_COLUMNS}) FROM vendor_accounts WHERE company_id IS NOT NULL),
     later AS (SELECT * REPLACE ({NUMERIC_COLUMNS}) FROM fresh_accounts WHERE company_id IS NOT NULL),
     differing AS ((FROM earlier EXCEPT FROM later) UNION ALL (FROM later EXCEPT FROM earlier))
SELECT *, CASE WHEN company_id NOT IN (SELECT company_id FROM earlier) THEN 'inserted'
               WHEN company_id IN (SELECT company_id FROM differing) THEN 'updated'
               ELSE 'unchanged' END AS change_kind
FROM later
UNION ALL SELECT *, 'absent' FROM earlier WHERE company_id NOT IN (SELECT company_id FROM later)
"""


def _level_counts(column: str) -> str:
    return f"""
    SELECT '{column}' AS source_column, category,
           count(*) FILTER (NOT fresh) AS training_rows, count(*) FILTER (fresh) AS fresh_rows
    FROM (SELECT {column} AS category, false AS fresh FROM vendor_accounts
          UNION ALL SELECT {column}, true FROM fresh_accounts)
    GROUP BY category
    """


CATEGORY_DRIFT = f"""
SELECT *, training_rows / nullif((SELECT count(*) FROM vendor_accounts), 0) AS training_share,
       fresh_rows / nullif((SELECT count(*) FROM fresh_accounts), 0) AS fresh_share,
       CASE WHEN category IS NOT NULL AND training_rows = 0 THEN 'unseen'
            WHEN category IS NOT NULL AND fresh_rows = 0 THEN 'vanished' ELSE 'known' END AS level_status
FROM ({_level_counts("company_type")} UNION ALL {_level_counts("member_segment_atv")})
"""
