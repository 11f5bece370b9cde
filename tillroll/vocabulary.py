"""Page types and conversion statuses used by the business rules. Values are matched exactly."""

from pyspark.sql import Column
from pyspark.sql.functions import col

PRODUCT_PAGE = "product_detail"
CART_PAGE = "cart"
CHECKOUT_PAGE = "checkout"
CONFIRMATION_PAGE = "confirmation"

# Page types in the purchase funnel, in order.
PURCHASE_PATH = (PRODUCT_PAGE, CART_PAGE, CHECKOUT_PAGE, CONFIRMATION_PAGE)

CONVERTED = "converted"
ABANDONED = "abandoned"
BROWSED = "browsed"


def is_converted() -> Column:
    """Return whether a session ended in a purchase, or null if its status is null."""
    return col("conversion_status") == CONVERTED


def is_checkout_view() -> Column:
    """Return whether a view is of a checkout or confirmation page, or null if its type is null."""
    return col("page_type").isin(CHECKOUT_PAGE, CONFIRMATION_PAGE)
