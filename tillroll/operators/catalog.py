"""Product pricing and availability. Products and transactions must be deduplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    asc_nulls_last,
    call_function,
    col,
    datediff,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillroll.functions.numbers import rounded_ratio
from tillroll.functions.times import seconds_between
from tillroll.operators.lines import transaction_items, with_categories
from tillroll.operators.sales import product_sales
from tillroll.plans.lookup import join_dimension

_SECONDS_PER_DAY = 24 * 60 * 60


def is_sellable() -> Column:
    """Check whether a product is active and in stock."""
    return col("is_active") & (col("current_stock") > 0)


def available_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return sellable products. Those with an unknown category get a null ``category_name``."""
    return with_categories(products.filter(is_sellable()), categories, "left").select(
        "product_id",
        "name",
        "base_price",
        "current_stock",
        "category_id",
        "category_name",
    )


def current_prices(products: DataFrame) -> DataFrame:
    """Return each product's latest price, flagging a differing ``base_price`` as ``outdated``."""
    histories = products.select(
        "product_id", "base_price", _price_changes().alias("changes")
    )
    earliest = array_min("changes")
    latest = array_max("changes")
    is_outdated = latest.isNotNull() & ~col("base_price").eqNullSafe(latest["price"])
    return histories.select(
        "product_id",
        latest["price"].alias("current_price"),
        latest["date"].alias("price_since"),
        earliest["date"].alias("first_priced"),
        zeroifnull(array_size("changes")).alias("price_points"),
        is_outdated.alias("outdated"),
    )


def price_at_purchase(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return each order line with its ``list_price`` as of purchase time and the ``overcharge``."""
    list_price = col("in_force.price")
    return _get_lines_with_effective_price(transactions, products).select(
        "transaction_id",
        "line_no",
        "product_id",
        "unit_price",
        list_price.alias("list_price"),
        ((col("unit_price") - list_price) * col("quantity")).alias("overcharge"),
    )


def sales_by_list_price(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Compute sales velocity per product and list price period, to evaluate price changes.

    ``days`` is how long the price was in effect between the first and last orders in the dataset.
    """
    histories = products.select(
        "product_id", sort_array(_price_changes()).alias("changes")
    )
    end_dates = F.slice("changes.date", 2, size("changes"))
    periods = histories.select(
        "product_id",
        inline(arrays_zip("changes", end_dates)).alias("in_force", "until"),
    )
    bounds = transactions.agg(array(F.min("timestamp"), F.max("timestamp"))).scalar()
    start = greatest("in_force.date", bounds[0])
    end = least("until", bounds[1])
    days = when(
        bounds[0].isNotNull(),
        seconds_between(start, end).cast("double") / _SECONDS_PER_DAY,
    )

    sales = (
        _get_lines_with_effective_price(transactions, products)
        .groupBy("product_id", "in_force")
        .agg(F.sum("quantity").alias("units"), F.sum("subtotal").alias("revenue"))
    )
    observed_periods = periods.withColumn("days", days).filter(col("days") > 0)
    return observed_periods.join(sales, ["product_id", "in_force"], "left").select(
        "product_id",
        col("in_force.date").alias("price_since"),
        col("in_force.price").alias("list_price"),
        "days",
        zeroifnull("units").alias("units"),
        zeroifnull("revenue").alias("revenue"),
        (zeroifnull("units") / col("days")).alias("units_per_day"),
    )


def stock_cover(
    transactions: DataFrame, products: DataFrame, days: int = 28
) -> DataFrame:
    """Build a reorder list with each active product's days of cover at its recent sales velocity.

    Velocity is measured over the trailing ``days`` up to the latest order date. Results are sorted
    by ascending ``days_of_cover``; products with no recent sales get null and sort last.
    """
    max_date = transactions.agg(F.max("transaction_date")).scalar()
    sales = product_sales(
        transactions.filter(datediff(max_date, "transaction_date") < days)
    )
    joined = products.filter("is_active").join(
        sales.filter(col("units") > 0), "product_id", "left"
    )
    on_hand = greatest("current_stock", lit(0)).cast("long")
    cover = joined.select(
        "product_id",
        "name",
        "current_stock",
        zeroifnull("units").alias("recent_units"),
        rounded_ratio(on_hand * days, col("units"), 1).alias("days_of_cover"),
    )
    return cover.orderBy(asc_nulls_last("days_of_cover"), "product_id")


def _get_lines_with_effective_price(
    transactions: DataFrame, products: DataFrame
) -> DataFrame:
    histories = products.select(
        "product_id", sort_array(_price_changes()).alias("changes")
    )
    lines = join_dimension(
        transaction_items(transactions), histories, ["product_id"], "left"
    )
    return lines.withColumn(
        "in_force", _price_change_as_of(col("timestamp"), col("changes"))
    )


def _price_changes() -> Column:
    """Return ``price_history`` entries with a date and price, sortable by date then array index."""
    changes = transform(
        "price_history",
        lambda entry, index: struct(
            entry["date"].alias("date"),
            index.alias("place"),
            entry["price"].alias("price"),
        ),
    )
    return F.filter(
        changes, lambda entry: entry["date"].isNotNull() & entry["price"].isNotNull()
    )


def _price_change_as_of(timestamp: Column, changes: Column) -> Column:
    """Return the latest entry of the sorted ``changes`` at or before ``timestamp``.

    Binary search avoids scanning a long price history for every order line of a popular product.
    """
    highest_bit = zeroifnull(floor(log2(array_size(changes) + 1))).cast("int")

    def advance_offset(offset: Column, bit: Column) -> Column:
        probe = offset + call_function("shiftleft", lit(1), bit)
        return when(get(changes, probe - 1)["date"] <= timestamp, probe).otherwise(
            offset
        )

    return get(
        changes, aggregate(sequence(highest_bit, lit(0)), lit(0), advance_offset) - 1
    )
