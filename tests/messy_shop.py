"""Generate a small shop dataset with frequent ties, nulls, duplicates and boundary values.

All values, including the malformed CSV text, are synthetic. They are sampled from short lists so
that collisions are common.
"""

import csv
import datetime
import io
import random

from martsmith.sources.schemas import (
    CUSTOMERS,
    DOUBLE,
    GEOLOCATION,
    INT,
    ITEMS,
    LANDING_FILES,
    MART_SOURCES,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TEXT,
    TIMESTAMP_NTZ,
    Source,
)
from tests.support import at

# Includes times in New York's DST gap and overlap, a leap day and a year boundary.
TIMESTAMPS = [
    at(text)
    for text in (
        "2023-03-10 23:50:00",
        "2023-12-31 23:59:59.999999",
        "2024-02-09 02:30:00",
        "2024-02-29 00:00:00",
        "2024-03-10 02:30:00",
        "2024-08-05 01:30:00",
        "2024-09-01 00:00:00",
        "2024-10-03 12:00:00",
        "2024-11-03 01:30:00",
    )
]
TIME_GAPS = [
    datetime.timedelta(seconds=seconds)
    for seconds in (
        0,
        0,
        0.5,
        1200,
        1800,
        1801,
        3600,
        3601,
        86400,
        259200,
        2592000,
        -1,
        -90000,
    )
]
STATES = ["AA", "AA", "aa", "AA ", "BB", "", None]
CITIES = [
    "São Luís",
    "SAO  LUIS",
    " sao\tluis\n",
    "Sa\N{COMBINING TILDE}o Luis",
    'b,"c',
    " ",
    "",
]
CATEGORIES = ["toys", "toys", "Toys", "toys ", "garden", "", None]
STATUSES = [
    "created",
    "approved",
    "approved",
    "shipped",
    "delivered",
    "canceled",
    "deleted",
    None,
]
PAYMENT_TYPES = [
    "credit_card",
    "debit_card",
    "VOUCHER",
    "two\nlines",
    "\N{PARTY POPPER}",
    "",
    None,
]
AMOUNTS = [
    0.0,
    0.01,
    0.07,
    0.29,
    2.0,
    10.0,
    10.0,
    10.0,
    50.0,
    1999.99,
    -3.33,
    98765432.19,
    None,
]
COMMENTS = [
    'Broken, "really" broken\r\nand LATE\\',
    "late\n\nlate, lid broken",
    "très très naïve 包裹包裹 ok",
    "fine parcel, not broken",
    "\N{PARTY POPPER}",
    "  ",
    "",
    None,
]
ZIPS = ["01000", "1000", "02000", "03000", "09999"]
VALID_RAW_VALUES = {
    TEXT: ["a", "b", "c", "007", " a", *COMMENTS[:-1], '"', '""', "a\rb"],
    INT: ["1", "01", "2", "-0", "2147483647", "-2147483648", ""],
    DOUBLE: ["1", "-1.50", "00.1", "9223372036854775808", ""],
    TIMESTAMP_NTZ: ["2024-02-29", "2024-03-10 02:30:00", "2025-01-05 23:59:59", ""],
}
MALFORMED_RAW_VALUES = [
    *("2147483648", "+1", " 1", "1\n", "1e3", "1,5", ".5", "1.", "NaN", "-", "٣"),
    *(
        "2025-02-29",
        "2025-1-5",
        "05/01/2025",
        "2025-01-05T10:00:00",
        "2025-01-05 24:00:00",
    ),
    *("2025-01-05 10:00", "2025-01-05 10:00:60", "2025-01-05 10:00:00.5", "0000-01-01"),
]


def generate_messy_tables(seed: int) -> dict[Source, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def sample_id(prefix: str, count: int) -> str | None:
        """Sample an ID skewed low; the top two are orphan keys, and a few IDs are empty or null."""
        number = min(rng.randrange(count + 2), rng.randrange(count + 2))
        return pick([f"{prefix}{number}"] * 18 + ["", None])

    def maybe_null(value: object) -> object:
        return value if rng.random() < 0.85 else None

    def generate_order(order_id: str) -> tuple:
        timestamps = [pick(TIMESTAMPS) + pick(TIME_GAPS)]
        for _ in range(3):
            timestamps.append(timestamps[-1] + pick(TIME_GAPS))
        timestamps.append(timestamps[0] + pick(TIME_GAPS))
        return (
            order_id,
            sample_id("c", 25),
            pick(STATUSES),
            *map(maybe_null, timestamps),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def generate_ids(prefix: str, count: int) -> list[str]:
        return ["", *(f"{prefix}{number}" for number in range(count))]

    orders = [generate_order(order_id) for order_id in generate_ids("o", 120)]
    items = [
        (
            order_id,
            line,
            sample_id("p", 40),
            sample_id("s", 5),
            maybe_null(pick(TIMESTAMPS)),
        )
        + (pick(AMOUNTS), pick(AMOUNTS))
        for order_id in generate_ids("o", 130)
        for line in range(pick([0, 1, 1, 1, 2, 2, 3, 3] * 4 + [25]))
    ]
    payments = [
        (
            order_id,
            number,
            pick(PAYMENT_TYPES),
            pick([None, -1, 0, 1, 3, 14]),
            pick(AMOUNTS),
        )
        for order_id in generate_ids("o", 130)
        for number in range(pick([0, 1, 1, 2, 3]))
    ]
    reviews = [
        (
            f"r{rng.randrange(150)}",
            sample_id("o", 125),
            pick([1, 1, 2, 3, 4, 5, 0, 6, None]),
        )
        + (
            pick(["", None]),
            pick(COMMENTS),
            maybe_null(pick(TIMESTAMPS)),
            maybe_null(pick(TIMESTAMPS)),
        )
        for _ in range(200)
    ]
    updates = []
    for update_id in rng.sample(range(1000), 250):
        order_id = f"o{rng.randrange(90, 135)}"
        changed_at = pick(TIMESTAMPS[2:5]) + pick(TIME_GAPS)
        kind, row = pick(
            [("upsert", generate_order(order_id))] * 5 + [("delete", (order_id,))]
        )
        updates.append(
            (update_id, kind, changed_at, changed_at + abs(pick(TIME_GAPS)), *row)
        )
    exports = [
        (source, _generate_csv_export(rng, source))
        for source in MART_SOURCES
        for _ in range(8)
    ]
    return {
        ORDERS: add_duplicates(orders),
        ITEMS: add_duplicates(items),
        PAYMENTS: add_duplicates(payments),
        REVIEWS: add_duplicates(reviews),
        ORDER_UPDATES: add_duplicates(updates),
        PRODUCTS: [
            (
                product_id,
                pick(CATEGORIES),
                *(pick([None, -5, 0, 3, 40, 900]) for _ in range(7)),
            )
            for product_id in [*generate_ids("p", 40), "a", "007"]
        ],
        CUSTOMERS: add_duplicates(
            [
                (
                    customer_id,
                    sample_id("b", 15),
                    maybe_null(pick(ZIPS)),
                    maybe_null(pick(CITIES)),
                    pick(STATES),
                )
                for customer_id in generate_ids("c", 25)
            ]
        ),
        SELLERS: [
            (seller_id, maybe_null(pick(ZIPS)), pick(CITIES), pick(STATES))
            for seller_id in generate_ids("s", 5)
        ],
        GEOLOCATION: add_duplicates(
            [
                (pick(ZIPS[:-1]), maybe_null(pick([0.0, -23.5, -22.25, 8.0])))
                + (maybe_null(pick([0.0, -46.5, -43.0, 170.0])), pick(CITIES[:2]), "AA")
                for _ in range(30)
            ]
        ),
        LANDING_FILES: [
            (
                file_id,
                source.name,
                f"{source.name}_{pick('12')}.csv",
                pick(TIMESTAMPS[:3]),
                content,
            )
            for file_id, (source, content) in enumerate(add_duplicates(exports))
        ],
    }


def _generate_csv_export(rng: random.Random, source: Source) -> str:
    if rng.random() < 0.1:
        return ""
    types = {column.name: column.dataType for column in source.schema}
    columns = [name for name in types if rng.random() < 0.95] + ['Ex,"trä'] * (
        rng.random() < 0.3
    )
    if rng.random() < 0.3:
        rng.shuffle(columns)
    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    buffer.write(rng.choice(["", "\N{BYTE ORDER MARK}"]))
    writer.writerow([rng.choice([name, name, name.upper()]) for name in columns])
    for _ in range(rng.choice([0, 1, 2, 12, 12, 12])):
        fields = [
            rng.choice(
                VALID_RAW_VALUES[types.get(name, INT)]
                if rng.random() < 0.93
                else MALFORMED_RAW_VALUES
            )
            for name in columns
        ]
        writer.writerow(
            rng.choice([fields] * 12 + [fields[1:], [*fields, ""], [" "], [""], []])
        )
    return buffer.getvalue().removesuffix(rng.choice(["", line_end]))
