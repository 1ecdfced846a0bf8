"""Small synthetic warehouse tables with many nulls, duplicates, ties and boundary values."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from holdback.sources.tables import SCHEMAS
from tests.support import at, to_money

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}

# Timestamps at or near the cutoff, month starts, window starts and both 2023 DST transitions in New York.
EDGE_CASE_TIMESTAMPS = [
    None,
    "1969-12-31 23:00:00",
    "2021-12-31 23:00:00",
    "2022-05-01 00:00:00",
    "2023-01-01 00:00:00",
    "2023-03-12 02:30:00",
    "2023-09-02 23:59:59.999999",
    "2023-10-02 23:59:59.999998",
    "2023-10-03 00:00:00",
    "2023-11-05 01:30:00",
    "2023-12-01 23:59:59.999999",
    "2023-12-24 23:59:59.999999",
    "2023-12-31 23:59:59.999999",
    "2024-01-01 00:00:00",
    "2024-01-31 00:00:00",
    "2024-02-29 12:00:00",
    "2024-04-30 00:00:00",
    "2024-09-01 23:00:00",
    "2024-10-30 01:00:00",
    "2024-11-29 01:00:00",
    "2024-11-30 23:00:00",
]
EDGE_CASE_COMPANY_TYPES = [
    None,
    "",
    "Florist",
    "florist",
    "Florist ",
    "a.b",
    "a,b",
    "`a b`",
    "Café",
    "Café",
    "\U0001f3b5",
    "NaN",
]
EDGE_CASE_SCORES = [
    None,
    float("nan"),
    -0.1,
    1.5,
    0.0,
    0.1,
    0.3,
    0.39,
    0.4,
    0.5,
    0.55,
    0.7,
    0.9,
    1.0,
]
EDGE_CASE_NUMBERS = [None, float("nan"), 0.0, -1.0, 12.5]

PAYMENT_HEADERS = {
    "plain.csv": "COMPANY_ID,FF_ID,TRANSACTION_ON,PAYMENT_AMOUNT,AMOUNT_REFUNDED,IS_DISPUTE",
    "März 100%+/b.csv": ' is_dispute ,"Memo",Transaction_On,"ff_id",PAYMENT_AMOUNT,company_id',
}
ACCOUNT_HEADERS = {
    "accounts.csv": "ACCOUNT_ID,ADDRESS,COMPANY_ID,COMPANY_TYPE,MONTHS_AGE,GPV_2YEARS,WEBSITE_URL",
    "brief.csv": "member_segment_atv, company_id ,address",
}
CSV_FIELD_VALUES = {
    "company_id": ["1", "2.0", " 3 ", '"4"', "+5", "-6", "", "NULL"] * 3
    + ["1.5", "9223372036854775808"],
    "ff_id": ["7", "9223372036854775807", "n/a"],
    "account_id": ["8", "None"],
    "transaction_on": [
        *[
            "2023-05-06",
            "2023-03-12 02:30:00",
            '"2024-01-01T00:00:00"',
            " 2024-02-29 10:00:00.123456 ",
            "NaN",
        ]
        * 2,
        *[
            "2023-02-29",
            "2023-01-01 24:00:00",
            "2023-01-01 10:00",
            "2023-01-01 10:00:00Z",
            "1/2/2023",
        ],
    ],
    "payment_amount": ["1", "-2.345", "+.5", "7.", '" 3.10 "', "N/A", "0.005"] * 3
    + ["1e3", "$8", "9" * 17],
    "amount_refunded": ["0", "2.50", "nan"],
    "is_dispute": ["True", "fALSE", "1", "0.0", "NA"] * 3 + ["yes"],
    "memo": ["", "plain", '"a, ""b"""', '"two\nlines"', "back\\"],
    "address": [
        "",
        "1 Way\\",
        '"2 Way,\r\nTown"',
        '"3 ""Way""\n\nTown\n"',
        '"\n4 Way"',
        '" NA "',
        " padded ",
    ],
    "company_type": ["Florist ", '"a,b"', "nan", "写真"],
    "member_segment_atv": ["Low", ""],
    "months_age": ["1", " 2.5e1 ", "-.5E-2", ""] * 3 + ["inf", "1e999", "1d"],
    "gpv_2years": ["10.25", "null"],
    "website_url": ["", "shop.example"],
}


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write edge-case data for every warehouse table and return the directory path."""
    for table_name, rows in generate_edge_case_rows(random.Random(seed)).items():
        write_rows(output_dir, table_name, rows)
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write an empty version of every warehouse table and return the directory path."""
    for table_name in SCHEMAS:
        write_rows(output_dir, table_name, [])
    return str(output_dir)


def write_rows(output_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Write the rows to a Parquet file using the warehouse table's schema."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[data_type])
            for column, data_type in map(str.split, SCHEMAS[table_name].split(", "))
        ]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table_name}.parquet"
    )


def generate_edge_case_rows(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every warehouse table, keyed by table name."""
    choice = rng.choice
    vendor_ids = [*range(1, 60), *[1] * 30]

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 8)

    def make_payment() -> tuple:
        event_time = at(choice(EDGE_CASE_TIMESTAMPS))
        load_date = (event_time.date() if event_time else date(2024, 1, 1)) + timedelta(
            choice([-1, 0, 1, 1, 2, 30, 31, 400])
        )
        paid = choice([None, 0, -20, 100, 33.33, 1e9])
        refunded = choice([None, 0, 0, 0, 0, 20, -20, 150.01])
        ids = choice([None, *range(250)]), choice([None, *vendor_ids])
        return (
            *ids,
            event_time,
            to_money(paid),
            to_money(refunded),
            choice([None, True, False]),
            load_date,
        )

    def make_account(company_types: list, segments: list) -> tuple:
        categories = choice(company_types), choice(segments)
        return (
            choice([None, 1]),
            choice([None, *range(5, 70)]),
            *categories,
            choice(EDGE_CASE_NUMBERS),
            None,
            1.0,
            None,
            2.0,
            None,
            "",
        )

    def make_csv_records(headers: dict[str, str], count: int) -> list[tuple]:
        rows = []
        for record_id in range(count):
            file_name, header = choice(list(headers.items()))
            fields = [
                choice(CSV_FIELD_VALUES[column.strip(' "').lower()])
                for column in header.split(",")
            ]
            # Some records are deliberately malformed: truncated, with an extra field, empty or with an unclosed quote.
            record_fields = choice(
                [*[fields] * 16, fields[:2], [*fields, ""], [""], [fields[0], '"open']]
            )
            rows.append((record_id, file_name, header, ",".join(record_fields)))
        return rows

    training_accounts = add_duplicates(
        [
            make_account([*EDGE_CASE_COMPANY_TYPES, "gone"], [None, "Low", "High"])
            for _ in range(70)
        ]
    )
    fresh_accounts = training_accounts[:20] + [
        make_account([*EDGE_CASE_COMPANY_TYPES, *["new"] * 8], [None, "Low", "Starter"])
        for _ in range(50)
    ]
    policy_params = [
        (0.4, 0.3, 0.9),
        (0.0, 1.0, 0.0),
        (0.625, 0.3, 0.9),
        (0.1, 0.2, 0.8),
        (1.0, 0.3, 0.9),
    ]
    policy_params += [
        (None, 0.3, 0.9),
        (0.4, float("nan"), 0.9),
        (0.4, 0.3, 1.1),
        (-0.1, 0.3, 0.9),
    ]
    return {
        "payments": add_duplicates([make_payment() for _ in range(420)]),
        "vendor_accounts": training_accounts,
        "fresh_accounts": add_duplicates(
            [row for row in fresh_accounts if row[2] != "gone"]
        ),
        "payment_csv": make_csv_records(PAYMENT_HEADERS, 200),
        "account_csv": make_csv_records(ACCOUNT_HEADERS, 120),
        "score_feed": add_duplicates(
            [
                (
                    choice(vendor_ids),
                    at(choice(EDGE_CASE_TIMESTAMPS[1:])),
                    choice(EDGE_CASE_SCORES),
                )
                for _ in range(200)
            ]
        ),
        "trial_scores": [
            *add_duplicates(
                [
                    (
                        choice(vendor_ids),
                        choice(["a", "A", "a "]),
                        choice(EDGE_CASE_SCORES),
                    )
                    for _ in range(400)
                ]
            ),
            *[(vendor_id, f"only {vendor_id}", 0.5) for vendor_id in range(2, 9)],
        ],
        "policy_settings": [
            (setting_id, None, *params)
            for setting_id, params in enumerate(policy_params)
        ],
    }
