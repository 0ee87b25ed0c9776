"""Generate a small shop dataset with a wide range of data quality issues, a hot key in each table and many ties.

All names, email addresses and phone numbers are synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta

HOT_CUSTOMER = 7
HOT_ORDER = 5

NAMES = [
    *(
        "Ann Lee",
        "ann lee",
        " Ann Lee ",
        "Anne Lee",
        "Ann Lea",
        "nAn Lee",
        "Änn Lee",
        "Ann Lee\N{GRINNING FACE}",
    ),
    *(
        None,
        "",
        "  ",
        "\tBo",
        "B",
        "Bo",
        'O"Neil, \\Jo',
        "two\nlines",
        "Юля",
        "x" * 700,
    ),
]
EMAILS = [
    None,
    "",
    "  ",
    "\t",
    "unknown@domain.com",
    "no-at.example",
    "a@b",
    "\u00a0Pad@mail.example\n",
]
PHONES = [
    None,
    "",
    " ",
    "\t",
    "none",
    "000-000-0000",
    "Ext 444",
    "+1 (555) 010-0100",
    "٥٥٥٠١٠٠١٠٠",
]
BAD_DATES = [
    *(
        None,
        "",
        "soon",
        "01/02/2024",
        "2023-02-29",
        "0000-00-00",
        "0000-01-01",
        "2024-1-5",
        "2024-01",
        "2024-01-1 ",
    ),
    *(
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 24:00",
        "2024-01-05 10:00:00Z",
        "2024-01-05T",
        "２０２４-01-05",
    ),
]
TIMES = [" 00:00", "T00:00:00", " 02:30:00", "T10:30", " 23:59:59.999999"]
AMOUNTS = [
    None,
    math.nan,
    0.0,
    -0.0,
    -5.0,
    0.001,
    0.125,
    1.015,
    2.665,
    9_999_999.99,
    *[10.0, 49.99, 3000.0] * 8,
]
CURRENCIES = [
    None,
    "",
    " ",
    "NULL",
    "€",
    "usd\t",
    " eur",
    "\u00a0Jpy",
    "KRW",
    *["USD", "EUR", "JPY"] * 5,
]
STATUSES = [
    None,
    "",
    "completed",
    "COMPLETED ",
    "CANCELLED",
    "SYSTEM_ERROR",
    *["PENDING"] * 4,
    *["COMPLETED"] * 14,
]
DAYS = [
    date(1970, 1, 1),
    date(2025, 1, 3),
    *(date(2023, 10, 1) + timedelta(days=9 * n) for n in range(50)),
]


class MessyShopGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        orders = [self.order(range(1500)) for _ in range(900)]
        return {
            "raw_customers": [
                (position * 1000, *self.customer(range(90))) for position in range(240)
            ],
            "raw_orders": [
                *orders,
                *orders[:40],
                *[(1, HOT_CUSTOMER, "2024-03-10", 10.0, "USD", "COMPLETED")] * 200,
            ],
            "raw_rates": self.rates(0.6),
            "customer_feed": self.feed([self.customer(range(110)) for _ in range(90)]),
            "order_feed": self.feed(
                [self.order(range(1440, 1560)) for _ in range(500)]
            ),
            "rate_feed": self.feed(self.rates(0.2) + self.rates(0.2)),
        }

    def key(self, ids: range, hot_key: int) -> int | None:
        return self.random.choices(
            [hot_key, None, self.random.choice(ids)], [6, 1, 11]
        )[0]

    def date_text(self, days: list[date]) -> str | None:
        day = str(self.random.choice(days))
        choice = self.random.choice
        return self.random.choices(
            [day, day + choice(TIMES), choice(BAD_DATES)], [6, 2, 1]
        )[0]

    def customer(self, ids: range) -> tuple:
        choice = self.random.choice
        randrange = self.random.randrange
        email = choice([choice(EMAILS), f"user{randrange(400)}@mail.example"])
        phone = choice([choice(PHONES), f"555-010-{randrange(400):04}"])
        return (
            self.key(ids, HOT_CUSTOMER),
            choice(NAMES),
            email,
            phone,
            self.date_text(DAYS[:9]),
        )

    def order(self, ids: range) -> tuple:
        choice = self.random.choice
        keys = self.key(ids, HOT_ORDER), self.key(range(120), HOT_CUSTOMER)
        return (
            *keys,
            self.date_text(DAYS),
            choice(AMOUNTS),
            choice(CURRENCIES),
            choice(STATUSES),
        )

    def rates(self, coverage: float) -> list[tuple]:
        """Generate at most one valid rate per key, plus invalid rows with duplicate keys."""
        choice, rows = self.random.choice, []
        for currency, base_rate in {"EUR": 1.1, "JPY": 0.007, "USD": 2.0}.items():
            for day in DAYS[3:-2]:
                if self.random.random() < coverage:
                    rate = base_rate * choice([1, 1, 1, 1.01, 0.99, 10, 0.1])
                    rows.append(
                        (
                            choice([currency, currency, f" {currency.lower()}"]),
                            rate,
                            f"{day}{choice([''] * 9 + TIMES)}",
                        )
                    )
                rows += [
                    (currency, choice([None, math.nan, 0.0, -1.0]), str(day))
                ] * choice([0, 0, 0, 1, 2])
            rows += [
                (currency, base_rate, choice(BAD_DATES)),
                (choice([None, " "]), base_rate, str(DAYS[5])),
            ]
        return rows

    def feed(self, records: list[tuple]) -> list[tuple]:
        """Build an out-of-order change feed spanning the start of DST, with timestamp ties and duplicate events."""
        start = datetime(2025, 3, 4, 2, 30)
        changes = [
            (start + timedelta(hours=12 * self.random.randrange(24)), *record)
            for record in records
        ]
        changes += changes[::8]
        self.random.shuffle(changes)
        return [(position * 3, *change) for position, change in enumerate(changes)]
