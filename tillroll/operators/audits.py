"""Data quality checks for orders: arithmetic, referential integrity and session reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    arrays_zip,
    col,
    count,
    exists,
    explode,
    first,
    flatten,
    greatest,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillroll.functions.text import first_match
from tillroll.plans.lookup import join_dimension
from tillroll.plans.totals import union_by_name
from tillroll.vocabulary import is_converted

_REQUIRED_FIELDS = ("user_id", "timestamp", "subtotal", "discount", "total")
_LINE_FIELDS = ("product_id", "quantity", "unit_price", "subtotal")


def order_integrity_audit(
    transactions: DataFrame, users: DataFrame, sessions: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per ``transaction_id`` and violated ``rule``.

    Inputs may contain duplicates and superseded versions: only the much smaller set of findings
    needs to be deduplicated.
    """
    violations = [
        when(is_violated, rule) for rule, is_violated in _arithmetic_rules().items()
    ]
    findings = [
        transactions.select("transaction_id", explode(array(violations)).alias("rule"))
    ]
    foreign_key_checks = [
        ("unknown_user", "user_id", col("user_id"), users),
        ("unknown_session", "session_id", col("session_id"), sessions),
        ("unknown_product", "product_id", explode("items.product_id"), products),
    ]
    for rule, key, key_expr, dimension in foreign_key_checks:
        references = transactions.select("transaction_id", key_expr.alias(key)).dropna(
            subset=[key]
        )
        unmatched = join_dimension(
            references, dimension.select(key).distinct(), [key], "anti"
        )
        findings.append(unmatched.select("transaction_id", lit(rule).alias("rule")))
    return union_by_name(findings).dropna(subset=["rule"]).distinct()


def session_order_reconciliation(
    sessions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return a ``finding`` for each session that converted or is referenced by an order.

    Both inputs must be deduplicated. Quantities are compared, prices are not.
    """
    order_lines = arrays_zip(
        col("items.product_id").alias("product_id"),
        col("items.quantity").alias("quantity"),
    )
    orders = (
        transactions.dropna(subset=["session_id"])
        .groupBy("session_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("total").alias("order_total"),
            # The buyer and order lines are only checked for sessions with exactly one order.
            first("user_id").alias("buyer"),
            first(order_lines).alias("ordered"),
        )
    )
    joined = sessions.withColumn("known", lit(True)).join(orders, "session_id", "full")
    joined = joined.fillna(0, ["order_count", "order_total"])
    converted = is_converted().eqNullSafe(True)
    order_count = col("order_count")
    finding = first_match(
        [
            ("unknown_session", col("known").isNull()),
            ("not_converted", ~converted),
            ("no_order", order_count == 0),
            ("several_orders", order_count > 1),
            ("other_user", ~col("buyer").eqNullSafe(col("user_id"))),
            ("lines_differ", _quantities_differ(col("cart_contents"), col("ordered"))),
        ],
        otherwise="ok",
    )
    return joined.filter(converted | (order_count > 0)).select(
        "session_id", finding.alias("finding"), "order_count", "order_total"
    )


def _arithmetic_rules() -> dict[str, Column]:
    """Map each rule to its violation condition. Null comparisons yield null and are not flagged."""
    line_count = zeroifnull(array_size("items"))
    line_sum = aggregate(
        "items.subtotal", lit(0).cast("decimal(38,2)"), lambda acc, amount: acc + amount
    )
    return {
        "missing_field": _any_null([col(name) for name in _REQUIRED_FIELDS]),
        "no_lines": line_count == 0,
        "incomplete_line": exists(
            "items", lambda line: _any_null([line[field] for field in _LINE_FIELDS])
        ),
        "line_amount": exists(
            "items",
            lambda line: line["subtotal"] != line["quantity"] * line["unit_price"],
        ),
        "subtotal": (line_count > 0) & (col("subtotal") != line_sum),
        "total": col("total") != col("subtotal") - col("discount"),
    }


def _any_null(columns: list[Column]) -> Column:
    return greatest(*(column.isNull() for column in columns))


def _quantities_differ(cart: Column, order_lines: Column) -> Column:
    """Check whether any product's cart quantity differs from its total ordered quantity.

    Cart quantities are added and order quantities are subtracted. With entries sorted by product,
    the running balance must be zero at each product boundary and at the end.
    """

    def to_delta(product: Column, units: Column, sign: int) -> Column:
        signed_units = when(product.isNotNull(), units.cast("long") * sign)
        return struct(product.alias("product"), zeroifnull(signed_units).alias("units"))

    def build_state(product: Column, balance: Column, differs: Column) -> Column:
        return struct(
            product.alias("product"), balance.alias("units"), differs.alias("differs")
        )

    def apply_delta(acc: Column, delta: Column) -> Column:
        mismatch = (acc["units"] != 0) & ~acc["product"].eqNullSafe(delta["product"])
        return build_state(
            delta["product"], acc["units"] + delta["units"], acc["differs"] | mismatch
        )

    carted = transform(
        map_entries(cart), lambda e: to_delta(e["key"], e["value"]["quantity"], 1)
    )
    ordered = transform(
        order_lines, lambda line: to_delta(line["product_id"], line["quantity"], -1)
    )
    return aggregate(
        sort_array(flatten(array_compact(array(carted, ordered)))),
        build_state(lit(None).cast("string"), lit(0).cast("long"), lit(False)),
        apply_delta,
        lambda acc: acc["differs"] | (acc["units"] != 0),
    )
