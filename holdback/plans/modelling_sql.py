"""DuckDB SQL equivalents of the ``modelling`` queries that do not require a fitted model."""

from holdback.plans.accounts_sql import TRAINING_LEVELS
from holdback.plans.features_sql import KEEP_LABELLED, TRAINING_TABLE
from holdback.plans.modelling import NUMERIC_FEATURES

_NUMERIC_FEATURE_ARRAY = (
    f"[{', '.join(f'{name}::DOUBLE' for name in NUMERIC_FEATURES)}]"
)

CLASS_WEIGHTS = f"""
WITH sizes AS (
    SELECT refund_flag, count(*) AS size, sum(count(*)) OVER () AS total FROM ({KEEP_LABELLED}) GROUP BY 1),
shares AS (
    SELECT *, (total + 4) // 5 AS places, places * size // total AS whole, places * size % total AS remainder
    FROM sizes),
train AS (
    SELECT refund_flag, size - whole - (
        row_number() OVER (ORDER BY remainder DESC, refund_flag) <= places - sum(whole) OVER ())::INT AS kept
    FROM shares)
SELECT refund_flag, if(refund_flag = 1, 8e-1 * (sum(kept) OVER () - kept) / kept, 1) AS class_weight,
       kept::BIGINT AS train_rows
FROM train WHERE kept > 0
"""

ASSEMBLE_FEATURES = f"""
SELECT company_id,
       [coalesce(input, -1e18) FOR input IN {_NUMERIC_FEATURE_ARRAY}
            || [(type_indicator = 'COMPANY_TYPE_' || each)::DOUBLE FOR each IN types]
            || [(segment_indicator = 'MEMBER_SEGMENT_ATV_' || each)::DOUBLE FOR each IN segments]] AS features,
       refund_flag
FROM ({TRAINING_TABLE}), {TRAINING_LEVELS}
"""

FEATURE_PROFILE = f"""
SELECT feature_name, count(value) AS value_count, count(refund_flag) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, nullif(corr(value, refund_flag), 'NaN') AS label_correlation
FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature_name)
LEFT JOIN (SELECT unnest({list(NUMERIC_FEATURES)}) AS feature_name, unnest({_NUMERIC_FEATURE_ARRAY}) AS value, refund_flag
           FROM ({TRAINING_TABLE})) USING (feature_name)
GROUP BY feature_name
"""
