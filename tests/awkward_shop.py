"""Generate a small random shop dataset with ties, duplicates and nulls wherever possible.

All data is synthetic, including the deliberately malformed JSON.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

# Strings that differ only in case or whitespace, or that sort differently in UTF-8 and UTF-16.
EDGE_CASE_TEXTS = ["", " ", "a", "A", "a ", "é", "～", "\U0001f33f", "a/b=c%20+", "007"]
USERS = [
    "user_1",
    "user_10",
    "user_1_2",
    *EDGE_CASE_TEXTS[:8],
    *(f"user_{n}" for n in range(20, 32)),
]
PRODUCTS = [
    "prod_00001",
    "prod_000012",
    *EDGE_CASE_TEXTS[:8],
    *(f"prod_{n}" for n in range(6)),
]
CATEGORIES = [*EDGE_CASE_TEXTS, "cat_1", "cat_2", "cat_3"]
PAGES = [
    "home",
    "product_detail",
    "product_detail",
    "cart",
    "checkout",
    "confirmation",
    "Cart",
]
STATUSES = [
    "converted",
    "converted",
    "abandoned",
    "abandoned",
    "browsed",
    "Converted",
    "",
]
AMOUNTS = [
    "0",
    "0.01",
    "0.05",
    "0.25",
    "-3.35",
    "10",
    "33.33",
    "50",
    "100",
    "499.99",
    "500",
]

# Includes a timestamp in New York's daylight saving gap and pairs that are one week apart.
DAYS = [
    datetime(2024, 12, 31, 23, 50),
    datetime(2025, 1, 17),
    datetime(2025, 1, 24),
    datetime(2025, 3, 2, 2, 10),
    datetime(2025, 3, 9, 2, 10),
]
SECONDS = [0, 0, 0, 0.000001, 0.5, 1, 600, 600.000001, 1800, 2400.000002, 3600, 9000]


class EdgeCaseShop:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.load_seq = count(1)

    def tables(self):
        session_ids = [f"visit_{n}" for n in range(30)]
        tables = {
            "shop_products": [self.product() for _ in range(40)],
            "shop_users": [self.user() for _ in range(45)],
            "shop_sessions": [self.session() for _ in range(260)],
            "page_events": self.events(session_ids, 8, self.page_view),
            "cart_events": self.events(session_ids, 5, self.cart_change),
            "order_requests": [self.request(f"visit_{n}") for n in range(20, 90)],
        }
        orders = [self.transaction(f"txn_{n}") for n in range(160)]
        orders += [self.checkout(session) for session in tables["shop_sessions"][-60:]]
        tables["shop_transactions"] = orders
        return {
            **{name: self.with_copies(records) for name, records in tables.items()},
            "shop_categories": [self.category(key) for key in CATEGORIES[:-1]],
            "session_bounds": [
                self.bounds(key) for key in [*session_ids[:-3], "visit_idle"]
            ],
            "export_records": self.delivery(),
        }

    def pick(self, values):
        """Pick a random value, forcing the first a third of the time to create a hot key."""
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def or_null(self, value):
        return None if self.random.random() < 0.1 else value

    def record(self, **fields):
        return {name: self.or_null(value) for name, value in fields.items()}

    def several(self, factory, max_count):
        return [
            self.or_null(factory()) for _ in range(self.random.randint(0, max_count))
        ]

    def time(self, days=DAYS):
        return self.random.choice(days) + timedelta(seconds=self.random.choice(SECONDS))

    def amount(self):
        return Decimal(self.random.choice(AMOUNTS))

    def quantity(self):
        return self.random.choice([-1, 0, 1, 1, 2, 3, 7])

    def name(self):
        return self.random.choice(EDGE_CASE_TEXTS[2:8]) * self.random.choice(
            [1, 18, 19, 20, 21]
        )

    def place(self):
        location = {
            level: self.pick(EDGE_CASE_TEXTS) for level in ("city", "state", "country")
        }
        return self.record(**location)

    def terms(self):
        rate = Decimal(self.random.choice(["0", "0.05", "0.10", "0.15"]))
        return {"discount_rate": rate, "payment_method": self.pick(EDGE_CASE_TEXTS)}

    def with_copies(self, records):
        records = records + self.random.choices(records, k=len(records) // 5)
        return self.random.sample(records, len(records))

    def category(self, key):
        subcategories = self.several(
            lambda: self.record(name=self.name(), profit_margin=0.1), 3
        )
        return {
            "category_id": key,
            **self.record(name=self.name(), subcategories=subcategories),
        }

    def product(self):
        history = self.several(
            lambda: self.record(price=self.amount(), date=self.time()), 6
        )
        fields = self.record(
            name=self.name(),
            category_id=self.random.choice(CATEGORIES),
            base_price=self.amount(),
            current_stock=self.random.choice([-2, 0, 5, 9, 20, 41]),
            is_active=self.random.random() < 0.9,
            price_history=history,
            creation_date=self.time(),
        )
        key = self.random.choice(PRODUCTS[:-1])
        return {"product_id": key, **fields, "load_seq": next(self.load_seq)}

    def user(self):
        fields = self.record(
            user_id=self.random.choice(USERS),
            geo_data=self.place(),
            registration_date=self.time(),
            last_active=self.time(),
        )
        return {**fields, "load_seq": next(self.load_seq)}

    def line(self):
        quantity, price = self.quantity(), self.amount()
        subtotal = quantity * price + self.random.choice([0, 0, 0, 1])
        return self.record(
            product_id=self.pick(PRODUCTS),
            quantity=quantity,
            unit_price=price,
            subtotal=subtotal,
        )

    def transaction(self, key):
        items = self.several(self.line, 5)
        subtotal = sum((item["subtotal"] or 0 for item in items if item), Decimal(0))
        fields = self.record(
            session_id=f"sess_{self.random.randrange(400)}",
            user_id=self.pick(USERS),
            timestamp=self.time(),
            items=items,
            subtotal=self.random.choice([subtotal, self.amount()]),
            discount=self.pick([Decimal(0), self.amount()]),
            total=self.random.choice([subtotal, self.amount()]),
            payment_method=self.pick(EDGE_CASE_TEXTS),
            status="completed",
        )
        return {"transaction_id": key, **fields}

    def checkout(self, session):
        """Build an order from a session's cart, splitting each quantity across two line items."""
        items = [
            {"product_id": product_id, "quantity": quantity}
            for product_id, entry in (session["cart_contents"] or {}).items()
            if entry and entry["quantity"]
            for quantity in (1, entry["quantity"] - 1)
        ]
        ids = {key: session[key] for key in ("session_id", "user_id")}
        return {
            **self.transaction(f"txn_of_{session['load_seq']}"),
            **ids,
            "items": items,
        }

    def page_view(self):
        return self.record(
            page_type=self.random.choice(PAGES), product_id=self.pick(PRODUCTS)
        )

    def cart_line(self):
        return self.record(quantity=self.quantity(), price=self.amount())

    def cart_change(self):
        return {**self.record(product_id=self.pick(PRODUCTS)), **self.cart_line()}

    def session(self):
        device = self.pick(["mobile", "unknown", "", "Mobile", "desktop"])
        cart_products = [self.pick(PRODUCTS) for _ in range(self.random.randint(0, 3))]
        views = self.several(
            lambda: {**self.page_view(), **self.record(view_duration=7)}, 12
        )
        fields = self.record(
            end_time=self.time(),
            duration_seconds=self.random.randint(-5, 20),
            geo_data=self.place(),
            device_profile=self.record(
                type=device, os=self.pick(EDGE_CASE_TEXTS), browser="b"
            ),
            viewed_products=self.several(lambda: self.pick(PRODUCTS), 14),
            page_views=views,
            cart_contents={
                product: self.or_null(self.cart_line()) for product in cart_products
            },
            conversion_status=self.random.choice(STATUSES),
            referrer=self.pick(EDGE_CASE_TEXTS[:5]),
        )
        return {
            "session_id": f"sess_{self.random.randrange(300)}",
            "user_id": self.pick(USERS),
            "start_time": self.time(),
            **fields,
            "load_seq": next(self.load_seq),
        }

    def bounds(self, key):
        paid = self.random.random() < 0.8
        fields = self.record(end_time=self.time(DAYS[-1:]), paid=paid, **self.terms())
        return {
            "session_id": key,
            "user_id": self.pick(USERS),
            "start_time": self.time(),
            **fields,
        }

    def events(self, session_ids, events_per_session, factory):
        return [
            {
                "session_id": self.pick(session_ids),
                "seq": seq,
                "timestamp": self.time(DAYS[-1:]),
            }
            | factory()
            for seq in range(events_per_session * len(session_ids))
        ]

    def request(self, key):
        fields = self.record(order_lines=self.several(self.line, 4), **self.terms())
        required_fields = {
            "user_id": self.pick(USERS),
            "timestamp": self.time(DAYS[-1:]),
        }
        return {"request_id": key, **required_fields, **fields}

    def delivery(self):
        id_counter = count()
        factories = {
            "categories.json": lambda: self.category(f"cat_{next(id_counter)}"),
            "users_0.json": self.user,
            "users é+%41.json": self.user,
            "products_0.json": self.product,
            "products_1.json": lambda: {
                **self.product(),
                "product_id": self.pick(PRODUCTS[::-1]),
            },
            "transactions_0.json": lambda: self.transaction(f"txn_{next(id_counter)}"),
            "Transactions_1.json": lambda: self.transaction("txn_stray"),
            "sessions_2.json": self.session,
            "sessions_10.json": self.session,
            "sessions_3.json.tmp": self.session,
        }
        return [
            {
                "file_name": file_name,
                "record_no": record_no,
                "body": self.body(factory()),
            }
            for file_name, factory in factories.items()
            for record_no in self.random.sample(range(1, 99), 40)
        ]

    def body(self, record):
        def serialize(value):
            return (
                value.isoformat()
                if isinstance(value, datetime)
                else float(value) * 3 / 3
            )

        corruptions = {
            "total": ["12,50", "12.505", "", 81.74999999999999, 1e2, True, [1]],
            "base_price": ["n/a", "7.5", 0.005, 1e30],
            "duration_seconds": ["610", "ten", 1.5, 2**40],
            "current_stock": ["12", "1 2"],
            "timestamp": ["2025-02-30T10:00:00", "soon", "2025-02-10", 5],
            "start_time": [
                "11/02/2025 09:30",
                "2025-02-10T25:00:00",
                "2025-01-17T00:00:00.50",
            ],
            "items": ["none", {"a": 1}, [1, None]],
            "page_views": [7],
            "device_profile": ["phone"],
            "cart_contents": [[["p", {"quantity": "2"}], ["q", None]], "empty"],
            next(iter(record)): [None],
        }
        for field in sorted(corruptions.keys() & record.keys()):
            if self.random.random() < 0.15:
                record[field] = self.random.choice(corruptions[field])
        text = json.dumps(
            record, default=serialize, ensure_ascii=self.random.random() < 0.5
        )
        malformed = [
            None,
            "",
            "null",
            "42",
            f"[{text}]",
            text[:-1],
            text + "}",
            text + text,
        ]
        padded = [f" {text} ", "{\n" + text[1:]]
        return (
            self.random.choice(malformed + padded)
            if self.random.random() < 0.25
            else text
        )
