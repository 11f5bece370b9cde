"""Schema definitions for the shop's five entities and four raw feeds.

Monetary values are decimals, so sums are exact in any order. Timestamps have no time zone.
"""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
MONEY = DecimalType(18, 2)
RATE = DecimalType(4, 2)
TIMESTAMP = TimestampNTZType()


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _array_of_structs(**fields: DataType) -> ArrayType:
    return ArrayType(_record(**fields))


@dataclass(frozen=True)
class Entity:
    """A record type delivered by the shop. The first field is the primary key.

    A ``versioned`` entity can be redelivered with updates. Its loaded rows include
    ``load_seq``, a load sequence number where higher values are more recent.
    """

    name: str
    file_pattern: str
    versioned: bool
    fields: StructType

    @property
    def key(self) -> str:
        """Name of the primary key field."""
        return self.fields[0].name

    @property
    def schema(self) -> StructType:
        """Schema of the loaded rows."""
        version_fields = [StructField("load_seq", LONG)] if self.versioned else []
        return StructType([*self.fields, *version_fields])

    def narrowed(self, **overrides: DataType) -> "Entity":
        """Return a copy with some field types overridden, for readers needing a narrower schema."""
        return replace(
            self,
            fields=_record(**{f.name: f.dataType for f in self.fields} | overrides),
        )


CATEGORIES = Entity(
    name="categories",
    file_pattern="categories*.json",
    versioned=False,
    fields=_record(
        category_id=STRING,
        name=STRING,
        subcategories=_array_of_structs(
            subcategory_id=STRING, name=STRING, profit_margin=DoubleType()
        ),
    ),
)

PRODUCTS = Entity(
    name="products",
    file_pattern="products*.json",
    versioned=True,
    fields=_record(
        product_id=STRING,
        name=STRING,
        category_id=STRING,
        base_price=MONEY,
        current_stock=INT,
        is_active=BOOLEAN,
        price_history=_array_of_structs(price=MONEY, date=TIMESTAMP),
        creation_date=TIMESTAMP,
    ),
)

USERS = Entity(
    name="users",
    file_pattern="users*.json",
    versioned=True,
    fields=_record(
        user_id=STRING,
        geo_data=_record(city=STRING, state=STRING, country=STRING),
        registration_date=TIMESTAMP,
        last_active=TIMESTAMP,
    ),
)

TRANSACTIONS = Entity(
    name="transactions",
    file_pattern="transactions*.json",
    versioned=False,
    fields=_record(
        transaction_id=STRING,
        session_id=STRING,
        user_id=STRING,
        timestamp=TIMESTAMP,
        items=_array_of_structs(
            product_id=STRING, quantity=INT, unit_price=MONEY, subtotal=MONEY
        ),
        subtotal=MONEY,
        discount=MONEY,
        total=MONEY,
        payment_method=STRING,
        status=STRING,
    ),
)

SESSIONS = Entity(
    name="sessions",
    file_pattern="sessions_*.json",
    versioned=True,
    fields=_record(
        session_id=STRING,
        user_id=STRING,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
        duration_seconds=INT,
        geo_data=_record(city=STRING, state=STRING, country=STRING, ip_address=STRING),
        device_profile=_record(type=STRING, os=STRING, browser=STRING),
        viewed_products=ArrayType(STRING),
        page_views=_array_of_structs(
            timestamp=TIMESTAMP,
            page_type=STRING,
            product_id=STRING,
            category_id=STRING,
            view_duration=INT,
        ),
        cart_contents=MapType(STRING, _record(quantity=INT, price=MONEY)),
        conversion_status=STRING,
        referrer=STRING,
    ),
)

# The session store only counts page views, and parsing all their fields would double the load time.
SESSIONS_TO_STORE = SESSIONS.narrowed(
    page_views=_array_of_structs(view_duration=STRING)
)

# Sessions have their own keyed store and are optional; the other four entities are required.
CORE_ENTITIES = (CATEGORIES, PRODUCTS, USERS, TRANSACTIONS)
ENTITIES = (*CORE_ENTITIES, SESSIONS)

SESSION_BOUNDS = _record(
    session_id=STRING,
    user_id=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    paid=BOOLEAN,
    discount_rate=RATE,
    payment_method=STRING,
)

PAGE_EVENTS = _record(
    session_id=STRING,
    seq=LONG,
    timestamp=TIMESTAMP,
    page_type=STRING,
    product_id=STRING,
    category_id=STRING,
)

CART_EVENTS = _record(
    session_id=STRING,
    seq=LONG,
    timestamp=TIMESTAMP,
    product_id=STRING,
    quantity=INT,
    price=MONEY,
)

ORDER_REQUESTS = _record(
    request_id=STRING,
    user_id=STRING,
    timestamp=TIMESTAMP,
    order_lines=_array_of_structs(product_id=STRING, quantity=INT, unit_price=MONEY),
    discount_rate=RATE,
    payment_method=STRING,
)

# Unparsed JSON: one row per record, with its source file and 1-based position in that file.
RAW_RECORDS = _record(file_name=STRING, record_no=LONG, body=STRING)
