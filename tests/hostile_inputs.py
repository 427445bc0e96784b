"""Generate a small synthetic test dataset with a high rate of edge cases.

Keys have low cardinality, causing duplicates and ties, and each key type has a hot key covering about a third of its
table. Timestamps fall on and around load window boundaries. Strings and numbers are deliberately corrupted.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import utc

DATE_FORMATS = ("%Y-%m-%d", "%Y/%m/%d", "%d/%m/%Y", "%d-%m-%Y")
DATETIME_FORMATS = (
    *(f"{date_format} %H:%M:%S" for date_format in DATE_FORMATS),
    *DATE_FORMATS,
)
BOUNDARY_TIMES = (
    "2023-06-01",
    "2023-11-17",
    "2023-12-17",
    "2024-01-02",
    "2024-02-01",
    "2024-02-08",
    "2024-02-15 12:00",
)
LATER_BOUNDARY_TIMES = ("2024-02-29", "2024-03-04", "2024-04-01 12:00")
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, -1, 1, 3600, -86_400, 86_400, 7 * 86_400)
]
ARRIVAL_DELAYS = [
    timedelta(days=days) for days in (0, 0, 0, 0, 1, 7, 20, 60, 61, 95, -50)
] + [timedelta(1, 0, 1)]
BAD_TIMES = (
    None,
    "",
    "soon",
    "31/02/2024",
    "4/3/2024",
    " 2024-02-03",
    "2024-02-03T10:00:00",
    "2024-02-03 24:00:00",
)
NUMBERS = (
    "1",
    "2",
    "3",
    "10,5",
    "1.005",
    "-0.004",
    "-2",
    "0",
    " 7.5\t",
    "1e2",
    ".5",
    "250",
    "9999999999999999.99",
)
BAD_NUMBERS = (None, "", "1.234,56", "NaN", "two", "10000000000000000")
NAMES = (
    "Ana Lua",
    "ana lua ",
    "Ana Luz",
    "Anna Luaz",
    "Zoë Mar",
    "Zoë Mar",
    "Zo😀 Mar",
    "A||B",
    "A",
    "",
    None,
)
EMAILS = (
    "ana@mail.test",
    "ANA@MAIL.TEST ",
    "none",
    "",
    None,
    *(f"user{i}@mail.test" for i in range(400)),
)
CITIES = ("Vila Sol", " Vila Sol", "VILA SOL", "Porto", "", None)
STATES = (
    "VQ",
    " vq ",
    "Vale do Quirão",
    "vale do quirao\t",
    "Vale do Quirão",
    "TZ",
    "Twin",
    "ZZ",
    "\t",
    "",
    None,
)
STATUSES = (
    "processing",
    "Shipped",
    " delivered ",
    "DELIVERED",
    "cancelled",
    "Returned",
    "em análise",
    "",
    None,
)


class Generator(random.Random):
    def key(self, prefix, count):
        malformed_keys = (None, "", f"{prefix.lower()}-2", f"{prefix}-2 ")
        valid_key = f"{prefix}-{self.randrange(2, count)}"
        return self.choices(
            [f"{prefix}-1", self.choice(malformed_keys), valid_key], [30, 8, 62]
        )[0]

    def moment(self):
        return utc(self.choice(BOUNDARY_TIMES + LATER_BOUNDARY_TIMES)) + self.choice(
            TIME_OFFSETS
        )

    def times(self, column):
        event_time = self.moment()
        raw_timestamp = (
            self.choice(BAD_TIMES)
            if self.random() < 0.12
            else event_time.strftime(self.choice(DATETIME_FORMATS))
        )
        return {
            column: raw_timestamp,
            "ingested_at": event_time + self.choice(ARRIVAL_DELAYS),
        }

    def number(self):
        return self.choice(BAD_NUMBERS if self.random() < 0.12 else NUMBERS)

    def double(self):
        return self.choice(
            (0.0, 1.005, 2.675, -3.5, 0.07, 1234.5, 1e17, float("nan"), None)
        )

    def person(self):
        email = self.choice(EMAILS[:5] if self.random() < 0.6 else EMAILS)
        defaults = {
            "customer_name": NAMES[0],
            "email": None,
            "city": CITIES[0],
            "state": STATES[0],
        }
        random_values = {
            "customer_name": self.choice(NAMES),
            "email": email,
            "city": self.choice(CITIES),
        }
        random_values["state"] = self.choice(STATES)
        return {
            name: value if self.random() < 0.4 else defaults[name]
            for name, value in random_values.items()
        }

    def article(self):
        return {
            "product_name": self.choice(
                ("Pen 1", "Pen 2", 'Ink "XL"\nblue', "a||b", "", None)
            ),
            "category": self.choice(("Paper", "PAPER", "Música", None)),
            "subcategory": self.choice(("Pens", "Inks", "", None)),
            "brand": self.choice(("Acme", "", None)),
            "is_active": self.choice(("True", " yes ", "1", "no", "0", "maybe", None)),
        }

    def feed(self, count, row_factory):
        rows = [row_factory() for _ in range(count)]
        rows += self.sample(rows, count // 8)
        rows += [
            row | {"ingested_at": self.moment()}
            for row in self.sample(rows, count // 8)
        ]
        self.shuffle(rows)
        return rows

    def product(self):
        prices = {"cost_price": self.number(), "list_price": self.number()}
        return (
            {"product_id": self.key("P", 18)}
            | self.article()
            | prices
            | self.times("last_update")
        )

    def customer(self):
        return (
            {"customer_id": self.key("C", 50)}
            | self.person()
            | self.times("last_update_date")
        )

    def order(self):
        keys = {"order_id": self.key("O", 120), "customer_id": self.key("C", 56)}
        return (
            keys
            | {"order_status": self.choice(STATUSES), "total_amount": self.number()}
            | self.times("order_date")
        )

    def line(self):
        keys = {
            "order_item_id": self.key("OI", 900),
            "order_id": self.key("O", 130),
            "product_id": self.key("P", 22),
        }
        amounts = {
            name: self.number()
            for name in ("quantity", "unit_price", "discount_amount")
        }
        return (
            keys
            | amounts
            | {"promotion_id": self.key("PM", 5)}
            | self.times("updated_at")
        )

    def erasure_request(self, request_id):
        requested_at = self.choice(
            ("2024-01-01", "2024-04-01 12:00:00", "2024-04-01 12:00:00.000001")
        )
        customer_id = self.key("C", 56) if request_id else "_UNKNOWN_"
        return {
            "request_id": request_id,
            "customer_id": customer_id,
            "requested_at": utc(requested_at),
        }

    def inherited_version(self, surrogate_key):
        end = self.choice((self.moment(), utc("9999-12-31")))
        start = self.choice(
            (self.moment(), utc("2019-06-01"), utc("2023-07-01 00:00:00.000001"))
        )
        validity = {
            "effective_start": start,
            "effective_end": end,
            "is_current": self.random() < 0.5,
        }
        keys = {
            "customer_sk": surrogate_key,
            "customer_id": self.key("C", 36) or "",
            "row_hash": self.choice((None, None, "0" * 64)),
        }
        return keys | self.person() | validity

    def inherited_product(self, index):
        keys = {
            "product_sk": index * 2**31,
            "nk_product_id": f"P-{index}",
            "row_hash": self.choice((None, "0" * 64)),
        }
        return (
            keys
            | self.article()
            | {"cost_price": Decimal("1.50"), "last_update": self.moment()}
        )

    def clean_tables(self):
        dates = (
            datetime(2001, 7, 1),
            datetime(2001, 7, 1, 0, 0, 1),
            datetime(2001, 7, 20),
            datetime(1996, 2, 28),
            None,
        )
        keys = range(-60, 240)
        line_items = [
            {
                "l_orderkey": self.choice((3, self.choice(keys), 999)),
                "l_partkey": self.choice((1, 2, None)),
            }
            | {
                "l_linenumber": self.choice((1, 2, None)),
                "l_shipdate": self.choice(dates),
            }
            | {
                name: self.double()
                for name in ("l_quantity", "l_extendedprice", "l_discount")
            }
            for _ in keys
        ]
        return {
            "part": [
                {
                    "p_partkey": k,
                    "p_brand": "B",
                    "p_size": k % 3 or None,
                    "p_retailprice": self.double(),
                }
                for k in keys
            ],
            "customer": [
                {
                    "c_custkey": k,
                    "c_name": self.choice(("Customer#1", None)),
                    "c_nationkey": self.choice((0, 9, -3, None)),
                }
                for k in keys
            ],
            "orders": [
                {"o_orderkey": k, "o_custkey": self.choice((0, 10, 50, None))}
                | {"o_totalprice": self.double(), "o_orderdate": self.choice(dates)}
                for k in keys
            ],
            "lineitem": line_items + line_items[:40],
        }


def generate_adversarial_tables(seed):
    generator = Generator(seed)
    states = {"VQ": "Vale do Quirão", "TZ": "Twin", "TA": "TWÍN", "AB": "tz"}
    return generator.clean_tables() | {
        "bronze_products": generator.feed(70, generator.product),
        "bronze_customers": generator.feed(260, generator.customer),
        "bronze_orders": generator.feed(400, generator.order),
        "bronze_order_items": generator.feed(1400, generator.line),
        "legacy_customer_scd": [
            generator.inherited_version(key)
            for key in generator.sample(range(2**32, 2**32 + 999), 120)
        ],
        "legacy_product_dim": [generator.inherited_product(i) for i in range(9, 26)],
        "erasure_requests": [generator.erasure_request(i) for i in range(15)],
        "state_names": [
            {"state_code": code, "state_name": name} for code, name in states.items()
        ],
    }
