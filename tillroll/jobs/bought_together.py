"""Market basket analysis: multi-product baskets and co-occurrence counts for product pairs."""

from pyspark.sql import DataFrame

from tillroll.operators.baskets import multi_product_baskets, product_pairs
from tillroll.sources.outputs import publish


def run(transactions: DataFrame, output_folder: str) -> DataFrame:
    """Publish ``baskets``, the basket count and ``product_pairs``, and return the pairs."""
    with publish(transactions.sparkSession, output_folder) as output:
        baskets = output.write("baskets", multi_product_baskets(transactions))
        output.report(multi_product_baskets=baskets.count())
        return output.write("product_pairs", product_pairs(baskets))
