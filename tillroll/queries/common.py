"""Shared query helpers: output casting for monetary columns and reusable SQL fragments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType


def result(df: DataFrame, columns: str = "*") -> DataFrame:
    """Select the space-separated columns and cast any decimal columns to double."""
    selected_df = df.select(columns.split())
    decimal_cols = [
        f.name for f in selected_df.schema if isinstance(f.dataType, DecimalType)
    ]
    return selected_df.withColumns(
        {name: col(name).cast("double") for name in decimal_cols}
    )


def sql_iso(timestamp_expr: str) -> str:
    """Build SQL that formats a timestamp as the ISO 8601 string used in row keys."""
    return f"replace(strftime({timestamp_expr}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def sql_half_up(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for exact division with half-up rounding (ties away from zero)."""
    return _sql_rounded(numerator, denominator, scale, "true")


def sql_half_even(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for exact division with half-even rounding (ties to the even digit)."""
    return _sql_rounded(numerator, denominator, scale, "{whole} % 2 = 1")


def _sql_rounded(numerator: str, denominator: str, scale: int, tie_rule: str) -> str:
    num = f"(CAST(abs({numerator}) * 100 AS HUGEINT) * {10**scale})"
    denom = f"nullif(CAST(abs({denominator}) * 100 AS HUGEINT), 0)"
    quotient = f"({num} // {denom})"
    twice_rem = f"2 * ({num} % {denom})"
    carry = f"{twice_rem} > {denom} OR {twice_rem} = {denom} AND {tie_rule.format(whole=quotient)}"
    unscaled = (
        f"({quotient} + CAST({carry} AS INT)) * sign({numerator}) * sign({denominator})"
    )
    return f"(CAST({unscaled} AS DOUBLE) / {10**scale})"


# CTEs for the latest, deduplicated rows of each entity. Append a SELECT or further CTEs.
WITH_CURRENT_ROWS = f"""
WITH users AS (
    FROM shop_users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY load_seq DESC) = 1
), products AS (
    FROM shop_products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_seq DESC) = 1
), sessions AS (
    FROM shop_sessions
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY load_seq DESC) = 1
), session_rows AS (
    SELECT user_id || '_' || {sql_iso("start_time")} AS row_key,
           coalesce(len(page_views), 0)::INT AS page_views_count, *
    FROM shop_sessions
    QUALIFY row_number() OVER (PARTITION BY user_id, start_time ORDER BY load_seq DESC) = 1
), transactions AS (
    SELECT DISTINCT * FROM shop_transactions
), lines AS (
    SELECT transaction_id, user_id, "timestamp", line_no::INT AS line_no, item.*
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS line_no
          FROM transactions)
), customers AS (
    SELECT user_id, count(*) AS orders, count(total) AS priced, coalesce(sum(total), 0) AS spent,
           min("timestamp") AS first_purchase, max("timestamp") AS last_purchase
    FROM transactions GROUP BY user_id
)"""
