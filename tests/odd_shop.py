"""A small retail dataset of edge cases. All names and text values are synthetic.

The data is skewed: one customer has a third of the orders and one order contains most of the
catalogue. Any non-key value may be null, unknown, padded, duplicated or over its limit.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

WALK_IN_CUSTOMER_ID = 1

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    'say "hi", then go',
    "back\\slash\\",
    "two\nlines",
    "windows\r\nline",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "a|b",
    "null",
    "x" * 100,
    "x" * 100 + " ",
]

_FEED_DATES = [
    "",
    " 2024-05-02 ",
    "2023-02-30",
    "01/04/2024",
    "0999-12-31",
    "2021-03-05",
    None,
]
_FEED_QUANTITIES = ["", "+2", "007", "2 pcs", "2147483648", "-1", "1.0", "\t1", None]
_FEED_AMOUNTS = [
    "  ",
    "1.005",
    "-1.005",
    "1e3",
    "12,50",
    ".5",
    "99999999.995",
    "0",
    None,
]


def odd_shop(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all nine tables, keyed by table name."""
    rng = random.Random(seed)

    def inject_nulls(row: tuple, null_rate: float = 0.03) -> tuple:
        return (
            row[0],
            *[None if rng.random() < null_rate else value for value in row[1:]],
        )

    def random_date() -> date:
        return date(2022, 3, 20) + timedelta(days=rng.randrange(760))

    def make_customer(customer_id: int) -> tuple:
        name = "".join(rng.choices("abA ", k=rng.randint(2, 5)))
        location = rng.choice(["Port", "Port", "port", "Port ", ""]), rng.choice(
            ["North", "South"]
        )
        return inject_nulls((customer_id, name, *location, random_date()))

    def make_basket() -> list[int]:
        frequent_ids = [product for product in (1, 2, 3) if rng.random() < 0.6]
        base_id = rng.randrange(4, 30)
        return [
            *frequent_ids,
            *[base_id, base_id + 1][: rng.randint(0, 2)],
            rng.randrange(1, 165),
        ]

    def make_order_lines(order_id: int, products: list[int]) -> list[tuple]:
        customer_id = (
            WALK_IN_CUSTOMER_ID
            if rng.random() < 1 / 3
            else int(rng.triangular(2, 125, 2))
        )
        store_id = rng.choice([0, 6, *[1, 1, 2, 3, 4, 5] * 5])
        order_date = random_date()
        return [
            inject_nulls(
                (
                    order_id,
                    customer_id if rng.random() < 0.97 else rng.randrange(1, 100),
                    product,
                    store_id,
                    order_date if rng.random() < 0.97 else random_date(),
                    rng.choice([1] * 30 + [2, 5, 0, -1]),
                    rng.choice(
                        [10, 10, 25.5, rng.randrange(500_000) / 100] * 8 + [0, -7.25]
                    ),
                ),
                null_rate=0.01,
            )
            for product in products
        ]

    def random_timestamp() -> str:
        return f"2024-{rng.choice(['04-30 23:59:59', '05-01 00:00:00', '06-15 12:00:00'])}+00:00"

    def make_sales_message(feed_id: int) -> tuple:
        order_id = rng.choice(
            [None, *[2**32 + rng.randrange(450, 560) for _ in range(20)]]
        )
        ids = order_id, rng.randrange(1, 125), rng.randrange(1, 165), rng.randrange(7)
        valid_values = f"2024-0{rng.randint(4, 6)}-11", "1", "149.50"
        edge_values = map(rng.choice, (_FEED_DATES, _FEED_QUANTITIES, _FEED_AMOUNTS))
        raw_values = [
            edge if rng.random() < 0.2 else valid
            for valid, edge in zip(valid_values, edge_values)
        ]
        return (feed_id, random_timestamp(), *inject_nulls(ids), *raw_values)

    customers = [
        (WALK_IN_CUSTOMER_ID, "Walk-in", "Port", "North", None),
        *map(make_customer, range(2, 105)),
    ]
    customers += [
        (105 + n, text, "Port", "North", random_date())
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    names = [
        "Bag",
        "Milk",
        "Loaf",
        *EDGE_CASE_STRINGS,
        *[f"Item {n}" for n in range(138)],
        "Milk",
        None,
    ]
    products = [
        (n, name, None if n == 40 else n % 7 + 1, 5) for n, name in enumerate(names, 1)
    ]

    sales = [
        line for n in range(500) for line in make_order_lines(2**32 + n, make_basket())
    ]
    sales += [
        (2**32 - 1, WALK_IN_CUSTOMER_ID, product, 1, "2023-06-01", 1, 3)
        for product in range(1, 160)
    ]
    sales += [
        (n, 105 + n, 1, 1, random_date(), 1, 10) for n in range(len(EDGE_CASE_STRINGS))
    ]
    sales += rng.sample(sales, 40)
    rng.shuffle(sales)

    reasons = ["Damaged", " damaged ", "Too big", "", "why " * 30]
    returns = [
        inject_nulls(
            (n, 2**32 + rng.randrange(-1, 530, 7), random_date(), rng.choice(reasons)),
            null_rate=0.08,
        )
        for n in range(90)
    ]
    returns += [(90 + n, 2**32 - 1, random_date(), f"own words {n}") for n in range(5)]
    messages = [make_sales_message(n) for n in range(300)]
    changes = [
        (n, random_timestamp(), *make_customer(rng.randrange(90, 140)))
        for n in range(80)
    ]
    changes.append((80, random_timestamp(), None, "No id", "", "", None))
    changes.append((81, random_timestamp(), 2, "", "y" * 51, "", None))
    # Each delivery includes either product 4 or product 5 in addition to a random basket.
    deliveries = [
        inject_nulls(
            (n, WALK_IN_CUSTOMER_ID + n % 9, product, 1, random_date(), 1, 10),
            null_rate=0.01,
        )
        for n in range(120)
        for product in (rng.choice([4, 5]), *make_basket())
    ]
    return {
        "fact_sales": sales,
        "delivery_sales": deliveries,
        "dim_customers": customers,
        "dim_products": products,
        "dim_store": [
            (1, "Port"),
            (2, "Port"),
            (3, "port"),
            (4, ""),
            (5, "z" * 51),
            (0, None),
        ],
        "dim_category": [
            (1, "Food"),
            (2, "Food"),
            (3, None),
            (4, "c" * 51),
            (5, ""),
            (9, "Idle"),
        ],
        "order_returns": returns,
        "sales_feed": messages + rng.choices(messages, k=40),
        "customer_feed": changes + rng.choices(changes, k=15),
    }
