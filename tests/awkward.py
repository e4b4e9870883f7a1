"""Small synthetic edge-case tables with low-cardinality keys, many nulls and malformed text."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import csv_text, make_landing_row
from tillhouse.schema import DATE, FACT, LANDING_COLUMNS, STAR_TABLES, TYPED_COLUMNS

TEXT_VALUES = [
    None,
    "",
    "Rex",
    "Rex",
    "Rex",
    "rex",
    " Rex ",
    "Unknown",
    "R\u00e9x",
    "Re\u0301x",
    "a  b",
]
RARE_TEXT_VALUES = [
    "A B",
    "\U0001f43e" * 20,
    "x" * 21,
    "y" * 50 + "   ",
    "z" * 256,
    'say "hi", twice\nback\\slash',
    "\uff5e",
    "null",
]
DATE_STRINGS = [
    None,
    "",
    "1/2/2024",
    "01/02/2024",
    "1/3/2024",
    "12/24/2023",
    "12/25/2023",
    "2/29/2024",
    "2/29/2023",
    "1/1/2099",
    "1/1/1970",
    "3/1/1500",
    "5/3/24",
    " 1/2/2024",
    "1/2/2024\n",
    "1/1/0000",
]
INTEGER_STRINGS = [
    None,
    "",
    "1",
    "1",
    "3",
    "003",
    "+3",
    "-2",
    "0",
    " 7\t",
    "3.7",
    "2147483647",
    "2147483648",
]
DECIMAL_STRINGS = [
    None,
    "",
    "2.5",
    "2.5",
    "2.504",
    "2.495",
    "+2.50",
    "250e-2",
    ".5",
    "5.",
    "-0.005",
    "9.995",
    "99999999.99",
    "99999999.995",
    "NaN",
    "12,50",
]

SALE_DATES = [
    date(2022, 12, 30) + timedelta(days)
    for days in (0, 1, 2, 8, 9, 29, 30, 95, 365, 368, 400)
]
AMOUNTS = [
    Decimal(text)
    for text in ("0", "1.10", "1.10", "2.25", "3", "4.05", "-1.10", "9.99")
]
IDS = [-(2**63), -1, 0, 1, 2, 3, 5, 10, 15, 2**33, 2**53 + 1, 2**63 - 1]
ORPHAN_ID = 777


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    rows = _generate_landing_rows(rng)
    journal_rows = [make_landing_row(load_id) for load_id in (-60, -6, -6, -6, 0, 1)]
    landing_tables = {
        "raw_sales": rows,
        "csv_files": _build_csv_file_rows(rows),
        "load_journal": journal_rows,
    }
    return landing_tables | _generate_star_tables(rng)


def _random_text(rng: Random) -> str | None:
    return rng.choice(RARE_TEXT_VALUES if rng.random() < 0.03 else TEXT_VALUES)


def _generate_landing_rows(rng: Random) -> list[dict]:
    def random_value(column: str) -> str | None:
        dtype = TYPED_COLUMNS.get(
            column, "decimal" if column == "sale_total_price" else None
        )
        if dtype is None:
            return _random_text(rng)
        return rng.choice(
            {"date": DATE_STRINGS, "int": INTEGER_STRINGS}.get(dtype, DECIMAL_STRINGS)
        )

    valid_defaults = {"date": "1/2/2024", "int": "1", None: "Rex"}
    records = [
        dict.fromkeys(LANDING_COLUMNS),
        {
            column: valid_defaults.get(TYPED_COLUMNS.get(column), "1.10")
            for column in LANDING_COLUMNS
        },
    ]
    # Derive each row by mutating a copy of an earlier one, so keys repeat with different attributes.
    for _ in range(300):
        changed_columns = rng.sample(LANDING_COLUMNS, rng.choice([0, 1, 5, 20]))
        records.append(
            rng.choice(records)
            | {column: random_value(column) for column in changed_columns}
        )
    records += [records[1]] * 150
    return [make_landing_row(rng.randint(1, 12), **record) for record in records]


def _build_csv_file_rows(rows: list[dict]) -> list[dict]:
    records = [[row[column] for column in LANDING_COLUMNS] for row in rows]
    csv_texts = [
        csv_text(records[:60]),
        csv_text(records[:60]),
        csv_text(records[60:120], "\r\n"),
        csv_text(records[120:150], "\r\n").removesuffix("\r\n"),
        "\ufeff" + csv_text(records[150:180], quote_all=True),
        csv_text(records[180:200]).replace("customer_age", "Age").removesuffix("\n"),
        csv_text([records[200], records[201][:49], records[202]]),
        csv_text([[*records[203], None]]),
        csv_text([]),
        "",
        "",
    ]
    file_metadata = {"file_name": "till (1).csv", "arrived_at": datetime(2025, 1, 1)}
    return [
        file_metadata | {"file_id": file_id, "csv_text": text}
        for file_id, text in zip(reversed(IDS), csv_texts)
    ]


def _generate_star_tables(rng: Random) -> dict[str, list[dict]]:
    def random_value(dtype: str):
        if dtype == "string":
            return _random_text(rng)
        values_by_type = {
            "bigint": [*IDS, ORPHAN_ID],
            "int": [-2, 0, 1, 1, 3, 2**31 - 1],
            "date": SALE_DATES,
        }
        return rng.choice([None, *values_by_type.get(dtype, AMOUNTS)])

    valid_defaults = {"string": "Rex", "int": 1, "bigint": 1, "date": SALE_DATES[0]}
    star_tables = {}
    for table in STAR_TABLES:
        keys = [*IDS, *range(1000, 1900)] if table is FACT else IDS
        rows = [
            {column: random_value(dtype) for column, dtype in table.types.items()}
            for _ in keys
        ]
        rows[1] = dict.fromkeys(table.types)
        for i in range(2, len(rows), 3):
            rows[i] = {
                column: valid_defaults.get(dtype, AMOUNTS[1])
                for column, dtype in table.types.items()
            }
        star_tables[table.stored_name] = [
            row | {table.key: key} for row, key in zip(rows, keys)
        ]
    star_tables[DATE.stored_name] = [
        {"date": d, "month": d.month, "year": d.year} for d in SALE_DATES[:-1]
    ]

    sales = star_tables[FACT.stored_name]
    sales[0]["total_price"], sales[3]["total_price"] = Decimal("99999999.99"), Decimal(
        "-5000"
    )
    for sale in sales[4:300:3]:
        customer_id = rng.choice(IDS[:3])
        sale_date = rng.choice(SALE_DATES[:4])
        sale |= {"customer_id": customer_id, "store_id": 1, "sale_date": sale_date}
    return star_tables
