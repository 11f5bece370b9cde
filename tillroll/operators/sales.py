"""Revenue by payment method, month, product and category.

Transactions and products must be deduplicated. All order statuses are included. Order revenue is
net of discounts. Product and category revenue is summed from order lines, before discounts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    asc_nulls_last,
    col,
    concat,
    count,
    count_distinct,
    desc,
    lit,
    min_by,
    signum,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.functions.numbers import (
    RoundingMode,
    percentage,
    rounded_mean,
    sum_or_zero,
)
from tillroll.functions.text import first_match, truncate
from tillroll.functions.times import format_year_month
from tillroll.operators.lines import (
    prune_item_fields,
    transaction_items,
    with_categories,
    with_products,
)
from tillroll.plans.ranking import order_by_measure_desc, add_row_numbers
from tillroll.plans.totals import DEPTH, aggregate_with_totals

# Maximum label lengths that fit on a chart axis.
CATEGORY_LABEL_LENGTH = 20
PRODUCT_LABEL_LENGTH = 18

_SALES_ITEM_FIELDS = ("product_id", "quantity", "subtotal")


def sales_facts(transactions: DataFrame) -> DataFrame:
    """Select the columns for the product, customer and trend reports, to be materialized once."""
    return transactions.select(
        "transaction_id",
        "user_id",
        "timestamp",
        "total",
        "discount",
        prune_item_fields(*_SALES_ITEM_FIELDS),
    )


def revenue_by_payment_method(transactions: DataFrame) -> DataFrame:
    """Compute orders, revenue and average order value per payment method, highest revenue first."""
    method_totals = transactions.groupBy("payment_method").agg(
        count("*").alias("transaction_count"),
        F.sum("total").alias("total_revenue"),
        rounded_mean("total", 2, RoundingMode.UP).alias("avg_transaction"),
    )
    return method_totals.orderBy(
        order_by_measure_desc("total_revenue", "payment_method")
    )


def monthly_revenue(transactions: DataFrame) -> DataFrame:
    """Compute orders, revenue and average order value per calendar month, oldest first."""
    month_columns = ["transaction_year", "transaction_month"]
    monthly_totals = transactions.groupBy(month_columns).agg(
        count("*").alias("transactions"),
        F.sum("total").alias("revenue"),
        rounded_mean("total", 2, RoundingMode.UP).alias("avg_order"),
    )
    return monthly_totals.orderBy([asc_nulls_last(column) for column in month_columns])


def monthly_revenue_trend(transactions: DataFrame) -> DataFrame:
    """Return labelled monthly revenue, with growth since the first month on the last month's row.

    Partial months are not adjusted, and orders without a timestamp are excluded from the growth.
    """
    monthly_totals = transactions.groupBy(
        format_year_month(col("timestamp")).alias("month")
    ).agg(
        count("*").alias("transactions"),
        sum_or_zero("total").alias("revenue"),
        rounded_mean("total", 2).alias("avg_order"),
    )
    month = col("month")
    window = Window.partitionBy()
    is_series_end = (month == F.max(month).over(window)) & (
        month > F.min(month).over(window)
    )
    baseline = when(is_series_end, min_by("revenue", month).over(window))
    change = col("revenue") - col("base")
    direction = try_divide(signum(change), signum("base"))
    trend = monthly_totals.withColumn("base", baseline).select(
        "month",
        concat(substring(month, -2, 2), lit("/"), substring(month, -5, 2)).alias(
            "label"
        ),
        "transactions",
        "revenue",
        "avg_order",
        percentage(change, col("base"), 1).alias("growth_pct"),
        first_match([("Growth", direction >= 0), ("Decline", direction < 0)]).alias(
            "trend"
        ),
    )
    return trend.orderBy(asc_nulls_last("month"))


def discount_performance(transactions: DataFrame) -> DataFrame:
    """Compute orders, basket size and revenue by discount, as a whole percentage of the subtotal.

    Orders with a null discount or without a positive subtotal are grouped under a null percentage.
    """
    subtotal = when(col("subtotal") > 0, col("subtotal"))
    percent = (
        percentage(col("discount"), subtotal, 0).cast("long").alias("discount_percent")
    )
    units = aggregate(
        "items.quantity", lit(0).cast("long"), lambda acc, qty: acc + zeroifnull(qty)
    )
    discount_stats = transactions.groupBy(percent).agg(
        count("*").alias("orders"),
        (sum_or_zero(array_size("items.quantity")) / count("*")).alias("avg_lines"),
        (sum_or_zero(units) / count("*")).alias("avg_units"),
        sum_or_zero("subtotal").alias("gross_revenue"),
        sum_or_zero("discount").alias("discounts"),
        sum_or_zero("total").alias("revenue"),
        try_divide(F.sum("total").cast("double"), count("total")).alias(
            "avg_order_value"
        ),
    )
    return discount_stats.orderBy(asc_nulls_last("discount_percent"))


def category_orders(
    transactions: DataFrame, products: DataFrame, *group_by: Column
) -> DataFrame:
    """Compute distinct orders, units and revenue by category id and any ``group_by`` columns."""
    lines = with_products(_get_sales_lines(transactions), products)
    return lines.groupBy(*group_by, "category_id").agg(
        count_distinct("transaction_id").alias("order_count"),
        F.sum("quantity").alias("items_sold"),
        F.sum("subtotal").alias("revenue"),
    )


def category_performance(
    transactions: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top category ids by revenue, including ids missing from the category table."""
    category_totals = category_orders(transactions, products)
    return category_totals.orderBy(
        order_by_measure_desc("revenue", "category_id")
    ).limit(limit)


def product_sales(transactions: DataFrame) -> DataFrame:
    """Aggregate ``units``, ``revenue`` and ``lines`` per product id.

    The reports below use this pre-aggregated result so best sellers do not skew the catalog join.
    """
    return (
        _get_sales_lines(transactions)
        .groupBy("product_id")
        .agg(
            sum_or_zero("quantity").alias("units"),
            sum_or_zero("subtotal").alias("revenue"),
            count("*").alias("lines"),
        )
    )


def top_selling_products(
    sales: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top products by units sold.

    Products missing from the catalog count towards ``limit`` but are dropped from the result.
    """
    sort_order = order_by_measure_desc("units", "product_id")
    top_sellers = sales.orderBy(sort_order).limit(limit)
    return add_row_numbers(products.join(top_sellers, "product_id"), sort_order).select(
        "product_id",
        "rank",
        col("name").alias("product_name"),
        truncate(col("name"), PRODUCT_LABEL_LENGTH).alias("label"),
        "category_id",
        col("units").alias("total_quantity_sold"),
        col("revenue").alias("total_revenue"),
        col("lines").alias("number_of_orders"),
    )


def revenue_by_category(
    sales: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Rank all categories with sales by revenue and append a grand total row.

    ``number_of_transactions`` counts order lines; ``category_orders`` counts distinct orders.
    """
    totals = aggregate_with_totals(
        with_categories(with_products(sales, products), categories),
        [["category_id", "category_name"]],
        *(
            sum_or_zero(measure).alias(measure)
            for measure in ("revenue", "units", "lines")
        ),
    )
    is_category = col(DEPTH) > 0
    return add_row_numbers(
        totals, [desc(DEPTH), *order_by_measure_desc("revenue", "category_id")]
    ).select(
        "category_id",
        when(is_category, col("category_name"))
        .otherwise("TOTAL")
        .alias("category_name"),
        when(is_category, col("rank")).alias("rank"),
        col("revenue").alias("total_revenue"),
        when(is_category, col("units")).alias("total_items_sold"),
        when(is_category, col("lines")).alias("number_of_transactions"),
    )


def top_categories_by_name(
    sales: DataFrame, products: DataFrame, categories: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top category names by revenue. Categories with the same name are merged."""
    sort_order = order_by_measure_desc("revenue", "category_name")
    category_totals = (
        with_categories(with_products(sales, products), categories)
        .groupBy("category_name")
        .agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("orders"))
    )
    label = truncate(col("category_name"), CATEGORY_LABEL_LENGTH)
    return add_row_numbers(
        category_totals.orderBy(sort_order).limit(limit), sort_order
    ).select("rank", "category_name", label.alias("label"), "revenue", "orders")


def _get_sales_lines(transactions: DataFrame) -> DataFrame:
    return transaction_items(
        transactions.withColumn("items", prune_item_fields(*_SALES_ITEM_FIELDS))
    )
