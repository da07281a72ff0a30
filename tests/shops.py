"""Builders for small shop datasets. All customers, texts and malformed lines are synthetic test data."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from segmentry.sources.schemas import SCHEMAS

NOW = datetime(2023, 12, 31, 12)
EDGE_CASE_TEXTS = (
    "",
    " ",
    "  padded  ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "tab\there",
    "two\nlines",
    "dos\r\nlines\r\n",
    "lone\rreturn",
    "\n",
    "#not a comment",
    "007",
    "null",
    "São José 🙂",
    "\ufeffmarked",
    "nul\x00byte",
    "long " * 6000,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def format_timestamp(timestamp: datetime | str | None) -> str | None:
    return (
        timestamp.strftime("%Y-%m-%d %H:%M:%S")
        if isinstance(timestamp, datetime)
        else timestamp
    )


def _to_decimal(value) -> Decimal | None:
    return None if value is None else Decimal(f"{value:.2f}")


class ShopBuilder:
    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}

    def add(self, table: str, *values) -> None:
        """Append a row with values in schema order; omitted trailing columns are null."""
        self.rows[table].append(dict(zip(SCHEMAS[table], values)))

    def order(
        self,
        customer_unique_id,
        purchased_at=NOW,
        items=((None, 10, 1),),
        payments=(("boleto", 11),),
        reviews=((5, 1),),
    ) -> str:
        """Add an order with items (product, price, freight), payments (type, value) and reviews (score, delay in days)."""
        order_number = len(self.rows["shop_customers"])
        order_id = f"o{order_number}"
        customer_id = f"c{order_number}"
        self.add("shop_customers", customer_id, customer_unique_id)
        self.add(
            "shop_orders",
            order_id,
            customer_id,
            "delivered",
            format_timestamp(purchased_at),
        )
        for position, (product_id, price, freight) in enumerate(items, start=1):
            self.add(
                "order_items",
                order_id,
                position,
                product_id,
                "s1",
                None,
                _to_decimal(price),
                _to_decimal(freight),
            )
        for position, (payment_type, value) in enumerate(payments, start=1):
            self.add(
                "order_payments",
                order_id,
                position,
                payment_type,
                1,
                _to_decimal(value),
            )
        for position, (score, delay_days) in enumerate(reviews, start=1):
            created_at = datetime(2023, 3, 11)
            answered_at = (
                created_at + timedelta(days=delay_days)
                if isinstance(delay_days, int | float)
                else delay_days
            )
            self.add(
                "order_reviews",
                f"r{order_number}.{position}",
                order_id,
                score,
                None,
                None,
                format_timestamp(created_at),
                format_timestamp(answered_at),
            )
        return order_id

    def table(self, name: str) -> pa.Table:
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
        )
        return pa.Table.from_pylist(self.rows[name], schema)

    def write(self, output_dir: Path) -> str:
        output_dir.mkdir(parents=True, exist_ok=True)
        for name in SCHEMAS:
            pq.write_table(self.table(name), output_dir / f"{name}.parquet")
        return str(output_dir)


def _add_export_lines(shop: ShopBuilder) -> None:
    lines = (
        ",".join(SCHEMAS["shop_orders"]),
        "o1,c1,returned,2023-03-12 02:30:00,,,,",
        '"o2","c2","held, ""urgent""","",x,y,z," "',
        "late,c3,shipped,2024-01-02 03:04:05,,,,",
        'wrapped,c3,"two\nlines",,,,,',
        "o3,c3,shipped,2023-02-30 00:00:00,,,,",
        "o3,c3,shipped, 2023-02-03 00:00:00,,,,",
        ",c4,shipped,,,,,",
        'o4,"",shipped,,,,,',
        "o5,c5,shipped,,,,",
        "o5,c5,shipped,,,,,,",
        "o5;c5;shipped;;;;;",
        'o6,c6,"unclosed,,,,,',
        'o6,c6,in"side,,,,,',
        'o6,c6,"after"wards,,,,,',
        'o7,c7,shipped,,,,,""\n',
        'o8,c8,"' + 'many "" quotes ' * 5000 + '",,,,,',
        "",
        " ",
        None,
    )
    for line_number, line in enumerate(lines, start=1):
        shop.add("order_export_lines", "orders_b.csv", line_number, line)
    shop.add("order_export_lines", "orders_a.csv", 99, "o1,c1,outdated,,,,,")
    shop.add("order_export_lines", "orders_c.csv", 2, "late,c3,lost,,,,,")
    shop.add("order_export_lines", "orders_c.csv", 10, "late,c3,found,,,,,")


def odd_shop(seed: int = 7) -> ShopBuilder:
    """Build a shop dataset full of edge cases.

    Includes nulls, duplicates, refunds, malformed timestamps, orphaned keys, a hot customer key and many
    customers with identical purchases.
    """
    rng, shop = random.Random(seed), ShopBuilder()

    def maybe_edge_case(edge_cases, default):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    for local_name, english_name in (
        ("livros", "books"),
        ("revistas", "books"),
        ("jogos", "kids' games"),
        ("casa", None),
        ("é", "é"),
    ):
        shop.add("category_translation", local_name, english_name)
    for i in range(25):
        category = rng.choice(
            ["livros", "revistas", "jogos", "casa", "é", "JOGOS", "jogos ", None]
        )
        shop.add(
            "products",
            f"p{i}",
            category,
            30,
            maybe_edge_case([None, 100, 2000], rng.randrange(3000)),
        )
    invalid_timestamps = (
        None,
        "",
        "pending",
        "2023-02-30 10:00:00",
        "2023-05-01",
        "2023-05-01T10:00:00",
        "2023-05-01 10:00:00\n",
    )
    for _ in range(300):
        purchased_at = maybe_edge_case(
            [*invalid_timestamps, "2023-03-12 02:30:00"],
            NOW - timedelta(seconds=rng.randrange(70_000_000)),
        )
        items = [
            (
                maybe_edge_case(
                    [None, "unknown"], f"p{rng.randrange(25) * rng.randrange(2)}"
                ),
                maybe_edge_case([None, 0, -20, 50, 1000], rng.lognormvariate(4, 1)),
                maybe_edge_case([None, -3, 5], rng.uniform(0, 60)),
            )
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3, 7]))
        ]
        payments = [
            (
                maybe_edge_case(
                    [None, "", "BOLETO", "boleto "],
                    rng.choice(["credit_card", "credit_card", "boleto", "voucher"]),
                ),
                value,
            )
            for value in maybe_edge_case(
                [(), (None,), (30, -30), (-5,), (40, -10, 3)], (rng.uniform(5, 500),)
            )
        ]
        reviews = [
            (
                maybe_edge_case([None], rng.randint(1, 5)),
                maybe_edge_case(
                    [*invalid_timestamps, -3, 90, 0.5, 1.5], rng.uniform(0, 5)
                ),
            )
            for _ in range(maybe_edge_case([0, 2, 3], 1))
        ]
        customer_unique_id = (
            "guest"
            if rng.random() < 0.3
            else maybe_edge_case([None, "", "Ω", "𝔘", "Ａ"], f"u{rng.randrange(400)}")
        )
        shop.order(customer_unique_id, purchased_at, items, payments, reviews)
    for i in range(60):
        shop.order(
            f"u{i}-flash",
            NOW - timedelta(days=400),
            [("p0", 29.9, 0)] * (1 + i % 20 // 19),
        )
    shop.order(None, NOW + timedelta(days=2))
    shop.add("shop_customers", "browser", "never bought")
    shop.add(
        "shop_orders",
        "orphan",
        "nobody",
        None,
        format_timestamp(NOW + timedelta(days=90)),
    )
    for i in range(30):
        shop.add(
            "shop_orders",
            f"again{i}",
            "c0",
            None,
            format_timestamp(NOW - timedelta(days=20 * i)),
        )
        shop.add("order_items", "o1", 100 + i, "p0", None, None, _to_decimal(i), None)
    for order_id in ("orphan", "missing"):
        shop.add(
            "order_items", order_id, 1, "p1", None, None, _to_decimal(5), _to_decimal(1)
        )
        shop.add("order_payments", order_id, 1, "cheque", 1, _to_decimal(6))
        shop.add("order_reviews", "r-stray", order_id, 1)

    for row in shop.rows["shop_customers"]:
        row["customer_zip_code_prefix"] = rng.choice(["00123", "123", "99999", None])
        row["customer_city"] = maybe_edge_case(
            EDGE_CASE_TEXTS, rng.choice(["são josé", " SÃO JOSÉ ", "sao jose", None])
        )
        row["customer_state"] = rng.choice(["QA", "qa", "QB", None])
    for row, text in zip(shop.rows["order_reviews"], EDGE_CASE_TEXTS):
        row["review_comment_message"] = text
    shop.add("geolocation", "00123", -23.5, float("nan"), "São José", "QA")
    shop.add("geolocation", "00123", 0.0, 1e-7, None, None)
    shop.add("geolocation", "99999", -0.0, None, "sao jose ", "QB")
    _add_export_lines(shop)
    for name in (
        "order_items",
        "order_payments",
        "order_reviews",
        "geolocation",
        "order_export_lines",
    ):
        shop.rows[name] += rng.choices(
            shop.rows[name], k=len(shop.rows[name]) // 15 + 1
        )
        rng.shuffle(shop.rows[name])
    return shop


def extreme_shop() -> ShopBuilder:
    """Build an edge-case shop that also has the largest amounts and earliest and latest timestamps the columns allow."""
    shop = odd_shop(seed=11)
    max_amount = 9_999_999_999.99
    shop.add("products", "epic", "livros", 1, 2**31 - 1)
    shop.order(
        "whale",
        NOW,
        [("epic", max_amount, max_amount)] * 40,
        [("credit_card", max_amount)] * 9,
        [(5, "9999-12-31 23:59:59")] * 3,
    )
    shop.order(
        "debtor",
        NOW,
        [("epic", -max_amount, 0)],
        [("boleto", -max_amount), ("voucher", max_amount - 0.01)],
    )
    for i, purchased_at in enumerate(
        ("0001-01-01 00:00:00", "1582-10-10 12:00:00", "1969-12-31 23:59:59")
    ):
        shop.order(f"ancient {i}", purchased_at, reviews=[(0, purchased_at)])
    for purchased_at in (
        "2023-01-01 24:00:00",
        "2023-01-01 23:59:60",
        "2023-1-01 00:00:00",
        "２０２３-01-01 00:00:00",
    ):
        shop.order("sloppy", purchased_at)
    return shop
