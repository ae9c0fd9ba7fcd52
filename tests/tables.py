"""Builders for small test tables. All names, numbers and malformed values are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from venuelens.plans.modelling.frames import CATEGORIES
from venuelens.sources.schemas import (
    EXPORT_HEADERS,
    LISTING_COLUMNS,
    NULL_TOKENS,
    TABLE_SCHEMAS,
)

NAN, INFINITY = float("nan"), float("inf")
MAX_INT = 2**31 - 1
BASE_TIMESTAMP = datetime(2024, 3, 1, tzinfo=timezone.utc)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
}

EDGE_CASE_FLAGS = ["YES", " yes ", "Yes\t", "\xa0yes", "Y", "no", "All", "", None]
EDGE_CASE_VALUES = {
    "name": [
        "Caf\xe9",
        "Cafe\u0301",
        ' "Q", & Co ',
        "a\r\nb",
        "\U0001f35c",
        "\uff21",
        "",
        None,
    ],
    "online_order": EDGE_CASE_FLAGS,
    "book_table": EDGE_CASE_FLAGS,
    "rate": [
        *(
            "4.1 /5",
            "\xa03.9\u2003/5",
            "4/5",
            "4./5",
            "+4.5/5",
            "3.855/5",
            "9.999/5",
            "0.0/5",
        ),
        *(
            "4.5-5",
            "-1/5",
            "12/5",
            "4/5/5",
            "4.6/10",
            ".5/5",
            "3,8/5",
            "1e0/5",
            "NaN/5",
            "4.2\n",
        ),
        *("\u0664/5", "\x1f4/5", "NEW", "NEW ", "new", "-", "", None),
    ],
    "votes": [0, -1, 500, 501, MAX_INT, None],
    "location": [
        "Unknown",
        " Harbour",
        "harbour",
        "N/A",
        "Old\nTown",
        "back\\",
        "",
        None,
    ],
    "rest_type": ["Cafe, Bar", "\u3000Bar ,Pub", ", Kiosk", " ", "", None],
    "dish_liked": ["", "Soup", None],
    "cuisines": [
        "Thai,Greek",
        "Thai, Thai,  Thai\t",
        "Thai,, Greek, ",
        "a,b,c,d,e",
        " ",
        "",
        None,
    ],
    "approx_cost_for_two": [
        *(
            "1,200",
            "1200",
            "400.50",
            "399.995",
            "800.004",
            " 450\xa0",
            "1,2,3",
            "0",
            "-0",
            "-50",
        ),
        *(
            "99999999.995",
            "250000000",
            "300-400",
            "Rs 500",
            "1e3",
            "inf",
            "5d",
            "-",
            "",
            None,
        ),
    ],
    "listed_in_type": ["delivery", " Delivery", "", None],
}


def listing(row_id: int, **changes) -> dict:
    """Build a listing row from default values and the given column overrides."""
    defaults = {
        "row_id": row_id,
        "name": f"Outlet {row_id}",
        "online_order": "Yes",
        "book_table": "No",
        "rate": "4.0/5",
        "votes": 10,
        "location": "Harbour",
        "rest_type": "Cafe",
        "cuisines": "Thai",
        "approx_cost_for_two": "500",
        "listed_in_type": "Delivery",
    }
    return defaults | changes


def make_saved_filter(filter_id: int, **changes) -> dict:
    """Build a saved filter row from the dashboard defaults and the given overrides."""
    defaults = {
        "filter_id": filter_id,
        "locations": [],
        "price_tiers": [],
        "online_order": "All",
        "book_table": "All",
        "min_rating": 1.0,
        "page_no": 1,
    }
    return defaults | changes


def make_venue_plan(plan_id: int, **changes) -> dict:
    """Build a venue plan row from default values and the given column overrides."""
    defaults = {
        "plan_id": plan_id,
        "submitted_at": BASE_TIMESTAMP,
        "online_order": "Yes",
        "book_table": "No",
        "location": "Harbour",
        "rest_type": "Cafe",
        "listed_in_type": "Delivery",
        "cost_for_two": 500,
        "rating": 4.0,
        "cuisine_count": 1,
        "has_dish_liked": 0,
    }
    return defaults | changes


def export(file_id: int, text: str) -> dict:
    """Build a `listing_files` row for a landed CSV export."""
    return {
        "file_id": file_id,
        "file_name": f"export-{file_id}.csv",
        "landed_at": BASE_TIMESTAMP,
        "csv_text": text,
    }


def csv_text(
    rows: Iterable[dict], columns: Sequence[str] = LISTING_COLUMNS, **dialect
) -> str:
    """Serialise listing rows as CSV text with the export headers."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(EXPORT_HEADERS.get(column, column) for column in columns)
    writer.writerows([row.get(column) for column in columns] for row in rows)
    return buffer.getvalue()


def generate_listings(count: int, odd_share: float = 0.0, seed: int = 1) -> list[dict]:
    """Generate listings whose votes increase with rating and table booking.

    `odd_share` is the probability of replacing each value with an edge case.
    """
    rng = random.Random(seed)
    rows = []
    for row_id in rng.sample(range(-count, 3 * count), count):
        rating = rng.randint(25, 49) / 10
        has_booking = rng.random() < 0.3
        base_votes = 8 ** (rating - 2) * (6 if has_booking and rating > 3.5 else 1)
        row = listing(
            row_id,
            name=f"Outlet {rng.randint(1, count // 8)}",
            online_order=rng.choice(["Yes", "No"]),
            book_table="Yes" if has_booking else "No",
            rate=f"{rating}/5",
            votes=int(base_votes * rng.uniform(1, 2)),
            location=rng.choice(["Harbour"] * 6 + [f"Ward {n}" for n in range(12)]),
            rest_type=rng.choice(["Cafe", "Diner", "Bakery"]),
            cuisines=rng.choice(["Thai", "Thai, Greek", "Greek, Cajun, Sushi"]),
            approx_cost_for_two=f"{rng.randint(2, 24) * 50:,}",
            listed_in_type=rng.choice(["Delivery", "Dine-out", "Buffet"]),
        )
        for column, values in EDGE_CASE_VALUES.items():
            if rng.random() < odd_share:
                row[column] = rng.choice(values)
        rows.append(row)
    return rows


def make_edge_case_exports() -> list[dict]:
    """Build exports covering CSV format variations and records that violate each validation rule."""
    rng = random.Random(2)
    rows = generate_listings(120, odd_share=0.3, seed=3)
    for row in rows[::3]:
        row["votes"] = rng.choice(
            ["1,204", "4.5", "-7.9", "many", " +7\xa0", 2**31, 2**63, "NA"]
        )
    for row in rows[::7]:
        column = rng.choice(
            ["online_order", "book_table", "rate", "approx_cost_for_two"]
        )
        row[column] = rng.choice(
            ["\U0001f35c" * 10, "x" * 11, "x" * 20, "x" * 21, "x" * 51]
        )
    for row, token in zip(rows, NULL_TOKENS):
        row |= {"url": token, "address": f" {token}", "phone": "1\r\n2\r3\n\n4"}
    rows[5]["reviews_list"] = '[("ok", \\"so-so\\"),\n' * 9000
    shuffled_columns = rng.sample(LISTING_COLUMNS, len(LISTING_COLUMNS))
    texts = [
        csv_text(rows[:40]),
        csv_text(rows[:40]),
        csv_text(
            rows[40:70], [*shuffled_columns, "remark"], lineterminator="\n"
        ).removesuffix("\n"),
        csv_text(rows[70:100], shuffled_columns, quoting=csv.QUOTE_ALL),
        csv_text(rows[100:], ["location", "votes", "name"]),
        csv_text([]),
        "",
        'name,location,"a ""b"", c"\n\nA,B\r\n\r\nA,B,C,\nA,B,C,D\n""\n,\n \n"""",""""""\n\n',
        "approx_cost_for_two,name,location\n900,A,B\n",
    ]
    file_ids = [-3, 0, 1, 2, 5, 8, 13, 2**40, 2**63 - 1]
    return [export(file_id, text) for file_id, text in zip(file_ids, texts)]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build rows for all tables with nulls, duplicates, ties, extreme values and unparseable text."""
    rng = random.Random(4)
    listings = generate_listings(600, odd_share=0.25)
    listings += [
        row | {"row_id": 2**40 + n}
        for n, row in enumerate(rng.choices(listings, k=150))
    ]
    outlet_names = [row["name"] for row in listings[:40]] + ["Nobody", None]
    doubles = [None, NAN, INFINITY, -INFINITY, 0.0, -3.5, 21.0, 35.0, 35.25, 700.0]
    scores = [None, -5, 0, 59, 60, 74, 75, 89, 90, 100, MAX_INT]
    plans = [
        *(make_venue_plan(n, rating=2.5 + n / 10) for n in range(20)),
        make_venue_plan(
            20,
            cost_for_two=-1,
            cuisine_count=MAX_INT,
            **dict.fromkeys(CATEGORIES, "Unseen"),
        ),
        make_venue_plan(21, rating=NAN),
        make_venue_plan(22, rating=-INFINITY),
        make_venue_plan(23, cuisine_count=-1),
        *(
            make_venue_plan(30 + n, **{column: None})
            for n, column in enumerate(list(make_venue_plan(0))[2:])
        ),
    ]
    return {
        "listings": listings,
        "listing_files": make_edge_case_exports(),
        "dashboard_filters": [
            make_saved_filter(-1),
            make_saved_filter(2, page_no=9),
            make_saved_filter(3, page_no=MAX_INT),
            make_saved_filter(4, locations=["Harbour", "Harbour", "", None], page_no=2),
            make_saved_filter(5, locations=["Nowhere"]),
            make_saved_filter(6, locations=[None]),
            make_saved_filter(
                7, price_tiers=["Premium", "Premium", None], book_table="Yes"
            ),
            make_saved_filter(
                8, price_tiers=["Budget Friendly"], online_order="No", min_rating=4.1
            ),
        ],
        "comparison_requests": [
            {
                "request_id": n,
                "outlet_names": rng.choices(outlet_names, k=n % 8) if n else None,
            }
            for n in range(60)
        ],
        "venue_plans": plans + plans[::3],
        "candidates": [
            {
                "candidate_id": n,
                "age": rng.choice(doubles),
                "assessment_score": rng.choice(doubles),
                "category": rng.choice(["General", None]),
            }
            for n in range(41)
        ],
        "student_profiles": [
            {"student_id": n, "scores": rng.choices(scores, k=n % 7) if n else None}
            for n in range(50)
        ],
        "sales_records": [
            {
                "record_id": n // 2,
                "region": rng.choice(["North", "north ", f"Region {n}", None]),
                "product_category": rng.choice(["Tools", "", f"Category {n}", None]),
                "units_sold": rng.choice([None, -4, 0, 5, 100, MAX_INT]),
                "unit_price": rng.choice(doubles),
            }
            for n in range(200)
        ],
    }


def append_part_file(folder: Path, table: str, rows: Sequence[dict]) -> None:
    """Append `rows` to a table under `folder` as a new Parquet part file."""
    fields = (field.split() for field in TABLE_SCHEMAS[table].split(", "))
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), part_path)


def write_tables(folder: Path, **rows: Sequence[dict]) -> str:
    """Write every table as two part files, empty if no rows are given, and return the folder path."""
    for table in TABLE_SCHEMAS:
        for part_index in (0, 1):
            append_part_file(folder, table, rows.get(table, [])[part_index::2])
    return str(folder)
