"""Order integrity checks, session reconciliation and attribution queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import attribution, audits
from tillroll.queries.common import WITH_CURRENT_ROWS, result
from tillroll.schemas import PRODUCTS, SESSIONS, TRANSACTIONS, USERS
from tillroll.shop import open_shop


def order_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's completeness, arithmetic and referential integrity violations."""
    raw = open_shop(spark, folder).raw
    return audits.order_integrity_audit(
        raw(TRANSACTIONS), raw(USERS), raw(SESSIONS), raw(PRODUCTS)
    )


ORDER_INTEGRITY_AUDIT_SQL = f"""{WITH_CURRENT_ROWS}
SELECT transaction_id, 'missing_field' AS rule FROM transactions
WHERE user_id IS NULL OR "timestamp" IS NULL OR subtotal + discount + total IS NULL
UNION SELECT transaction_id, 'no_lines' FROM transactions ANTI JOIN lines USING (transaction_id)
UNION SELECT transaction_id, 'incomplete_line' FROM lines
WHERE product_id IS NULL OR quantity + unit_price + subtotal IS NULL
UNION SELECT transaction_id, 'line_amount' FROM lines WHERE subtotal <> quantity * unit_price
UNION SELECT transaction_id, 'subtotal' FROM transactions t JOIN lines l USING (transaction_id)
GROUP BY transaction_id, t.subtotal
HAVING count(l.subtotal) = count(*) AND sum(l.subtotal) <> t.subtotal
UNION SELECT transaction_id, 'total' FROM transactions WHERE total <> subtotal - discount
UNION SELECT transaction_id, 'unknown_user' FROM transactions ANTI JOIN users USING (user_id)
WHERE user_id IS NOT NULL
UNION SELECT transaction_id, 'unknown_session'
FROM transactions ANTI JOIN shop_sessions USING (session_id) WHERE session_id IS NOT NULL
UNION SELECT transaction_id, 'unknown_product' FROM lines ANTI JOIN products USING (product_id)
WHERE product_id IS NOT NULL
"""


def session_order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile converted sessions with the orders that reference them."""
    shop = open_shop(spark, folder)
    return result(audits.session_order_reconciliation(shop.sessions, shop.transactions))


SESSION_ORDER_RECONCILIATION_SQL = f"""{WITH_CURRENT_ROWS}, named AS (
    SELECT session_id, count(*) AS orders, sum(total) AS amount, min(user_id) AS buyer
    FROM transactions WHERE session_id IS NOT NULL GROUP BY session_id
), differing AS (
    SELECT session_id
    FROM (SELECT session_id, line.key AS product_id, line.value.quantity AS units
          FROM (SELECT session_id, unnest(map_entries(cart_contents)) AS line FROM sessions)
          UNION ALL
          SELECT session_id, product_id, -quantity
          FROM lines JOIN transactions USING (transaction_id))
    WHERE product_id IS NOT NULL GROUP BY session_id, product_id HAVING sum(units) <> 0
)
SELECT session_id,
       CASE WHEN s.session_id IS NULL THEN 'unknown_session'
            WHEN conversion_status IS DISTINCT FROM 'converted' THEN 'not_converted'
            WHEN orders IS NULL THEN 'no_order' WHEN orders > 1 THEN 'several_orders'
            WHEN buyer IS DISTINCT FROM user_id THEN 'other_user'
            WHEN s.session_id IN (FROM differing) THEN 'lines_differ' ELSE 'ok' END AS finding,
       coalesce(orders, 0) AS order_count, coalesce(amount, 0)::DOUBLE AS order_total
FROM sessions s FULL JOIN named USING (session_id)
WHERE conversion_status = 'converted' OR orders > 0
"""


def revenue_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute revenue to traffic sources via the order's session or the user's latest one."""
    raw = open_shop(spark, folder).raw
    return result(attribution.revenue_attribution(raw(TRANSACTIONS), raw(SESSIONS)))


REVENUE_ATTRIBUTION_SQL = f"""{WITH_CURRENT_ROWS}, credited AS (
    SELECT CASE WHEN own.session_id IS NOT NULL THEN 'linked'
                WHEN near.session_id IS NOT NULL THEN 'last_visit' ELSE 'none' END AS basis,
           if(own.session_id IS NOT NULL, own.referrer, near.referrer) AS referrer, total
    FROM transactions t LEFT JOIN sessions own ON own.session_id = t.session_id
    LEFT JOIN sessions near ON near.user_id = t.user_id
        AND near.start_time BETWEEN t."timestamp" - INTERVAL 7 DAY AND t."timestamp"
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY near.start_time DESC, near.load_seq DESC) = 1
)
SELECT basis, referrer, count(*) AS transactions, coalesce(sum(total), 0)::DOUBLE AS revenue
FROM credited GROUP BY basis, referrer
"""


def abandoned_cart_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return abandoned cart items and whether the user purchased them within seven days."""
    raw = open_shop(spark, folder).raw
    return result(attribution.abandoned_cart_recovery(raw(SESSIONS), raw(TRANSACTIONS)))


ABANDONED_CART_RECOVERY_SQL = f"""{WITH_CURRENT_ROWS}, abandoned AS (
    SELECT session_id, user_id, coalesce(end_time, start_time) AS left_at,
           unnest(map_entries(cart_contents)) AS line
    FROM sessions WHERE conversion_status = 'abandoned'
)
SELECT session_id, line.key AS product_id, a.user_id,
       (line.value.quantity * line.value.price)::DOUBLE AS cart_value,
       transaction_id AS recovered_by, "timestamp" AS recovered_at
FROM abandoned a LEFT JOIN lines l ON l.user_id = a.user_id AND l.product_id = line.key
    AND "timestamp" > left_at AND "timestamp" <= left_at + INTERVAL 7 DAY
WHERE line.value.quantity > 0
QUALIFY row_number() OVER (
    PARTITION BY session_id, line.key ORDER BY "timestamp", transaction_id) = 1
"""
