"""Build priced orders from converted carts and direct requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from tillroll.operators.lines import explode_records
from tillroll.operators.visits import paid_at_checkout
from tillroll.plans.lookup import join_dimension
from tillroll.plans.totals import union_by_name

# Values of an order's ``source`` column.
SOURCE_SESSION = "session"
SOURCE_REQUEST = "request"

_ORDER_ATTRIBUTES = ("user_id", "payment_method", "ordered_at", "discount_rate")
_HEADER_COLUMNS = ("source", "order_id", "session_id", *_ORDER_ATTRIBUTES)


def cart_to_order_lines(
    visits_with_checkout: DataFrame, cart_lines: DataFrame
) -> DataFrame:
    """Build order lines from the carts of converted visits.

    ``ordered_at`` is the visit's end time, falling back to its start time.
    """
    converted_visits = visits_with_checkout.filter(paid_at_checkout())
    converted_visits = converted_visits.withColumn(
        "ordered_at", coalesce("end_time", "start_time")
    )
    return join_dimension(cart_lines, converted_visits, ["session_id"]).select(
        "session_id",
        "product_id",
        *_ORDER_ATTRIBUTES,
        "quantity",
        col("price").alias("unit_price"),
        (col("quantity") * col("price")).alias("subtotal"),
    )


def explode_request_lines(requests: DataFrame) -> DataFrame:
    """Explode direct requests into unvalidated order lines. Requests must be deduplicated."""
    renamed = requests.withColumnRenamed("timestamp", "ordered_at")
    lines = explode_records(renamed, "order_lines", "request_id", *_ORDER_ATTRIBUTES)
    return lines.withColumn("subtotal", col("quantity") * col("unit_price"))


def get_billable_lines(cart_lines: DataFrame, request_lines: DataFrame) -> DataFrame:
    """Union cart and request lines, keeping those with a product, a price and a positive quantity.

    Cart lines are unordered, so they all get ``line_no`` 0.
    """
    carts = cart_lines.withColumns(
        {
            "source": lit(SOURCE_SESSION),
            "order_id": col("session_id"),
            "line_no": lit(0),
        }
    )
    requests = request_lines.withColumnRenamed("request_id", "order_id")
    lines = union_by_name([carts, requests.withColumn("source", lit(SOURCE_REQUEST))])
    return lines.dropna(subset=["product_id", "unit_price"]).filter(col("quantity") > 0)


def price_orders(lines: DataFrame) -> DataFrame:
    """Aggregate billable lines into one row per order with nested ``items``, discount and total."""
    item = struct("product_id", "quantity", "unit_price", "subtotal")
    sorted_lines = sort_array(collect_list(struct("line_no", item.alias("item"))))
    orders = lines.groupBy(*_HEADER_COLUMNS).agg(
        sorted_lines["item"].alias("items"), F.sum("subtotal").alias("subtotal")
    )
    discount = bround(col("subtotal") * zeroifnull("discount_rate"), 2)
    return orders.withColumns(
        {
            "line_count": size("items"),
            "discount": discount,
            "total": col("subtotal") - discount,
        }
    )
