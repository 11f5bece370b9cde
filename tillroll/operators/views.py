"""Expose the cleaned data as temporary views with fixed names for ad hoc SQL."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tillroll.operators.baskets import multi_product_baskets, product_pairs
from tillroll.operators.cleaning import impute_mean_price
from tillroll.operators.lines import transaction_items
from tillroll.operators.users import with_cohort


def register_views(
    users: DataFrame,
    products: DataFrame,
    transactions: DataFrame,
    sessions: DataFrame | None,
) -> dict[str, DataFrame]:
    """Create the temporary views and return them by name. The views are evaluated lazily.

    Missing prices are imputed. ``transaction_items`` exposes each line's fields both as top-level
    columns and in the ``item`` struct. If ``sessions`` is None, that view is dropped if it exists.
    """
    item = struct("product_id", "quantity", "unit_price", "subtotal")
    views = {
        "users": users,
        "products": impute_mean_price(products),
        "transactions": transactions,
        "transaction_items": transaction_items(transactions).withColumn("item", item),
        "product_pairs": product_pairs(multi_product_baskets(transactions)),
        "users_cohort": with_cohort(users),
    }
    if sessions is None:
        users.sparkSession.catalog.dropTempView("sessions")
    else:
        views["sessions"] = sessions
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
