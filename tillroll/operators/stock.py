"""Allocate stock to order lines in FIFO order, without partial fills.

A running sum is only valid up to a product's first shortfall: with 5 in stock, requests for 4, 3
and 1 are allocated 4, 0 and 1. Only the lines from that point on are processed sequentially, and
only if stock remains. A hot product with too many lines for a single task is split into blocks,
the opening stock of each block is computed, and all blocks are allocated in parallel.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    when,
    zeroifnull,
)

from tillroll.functions.numbers import sum_or_zero
from tillroll.functions.text import first_match
from tillroll.plans.lookup import join_dimension
from tillroll.plans.ordered import BLOCK, split_into_blocks, get_boundary_key_rows
from tillroll.plans.sizes import has_hot_key
from tillroll.plans.totals import DEPTH, union_by_name, aggregate_with_totals
from tillroll.shipping import ship_package
from tillroll.sources.scratch import materialize

ACCEPTED = "accepted"
SHORT = "short"

_PIECE = ["product_id", BLOCK]


def allocate_stock(
    lines: DataFrame,
    products: DataFrame,
    order: Sequence[str],
    even_if_inactive: Column | bool = False,
) -> DataFrame:
    """Allocate stock to each product's lines by ``order``, which must be unique within a product.

    Adds an ``outcome`` column: ``invalid`` without a positive quantity, ``unknown`` for a missing
    product, ``inactive`` for an inactive one, otherwise ``accepted`` or ``short``. The last two
    also get ``stock_after``. ``even_if_inactive`` marks lines that skip the active product check.
    """
    inventory = products.select(
        "product_id",
        "is_active",
        zeroifnull("current_stock").cast("long").alias("stock"),
    )
    is_sellable = col("is_active").eqNullSafe(True) | lit(even_if_inactive)
    rejection_reason = first_match(
        [
            ("invalid", zeroifnull("quantity") < 1),
            ("unknown", col("stock").isNull()),
            ("inactive", ~is_sellable),
        ]
    )
    validated = join_dimension(lines, inventory, ["product_id"], "left").withColumn(
        "refusal", rejection_reason
    )
    requested_qty = when(col("refusal").isNull(), col("quantity").cast("long"))
    queue = materialize(validated.withColumn("wanted", requested_qty), "queue")
    if has_hot_key(queue, ["product_id"]):
        queue = _with_block_opening_stock(
            split_into_blocks(queue, ["product_id"], order), order
        )
    else:
        queue = queue.withColumn(BLOCK, lit(0))

    allocations = _allocate_within_blocks(queue, order)
    is_fulfillable = col("wanted") <= col("stock_before")
    return allocations.select(
        *lines.columns,
        coalesce("refusal", when(is_fulfillable, ACCEPTED).otherwise(SHORT)).alias(
            "outcome"
        ),
        _stock_after_allocation().cast("int").alias("stock_after"),
    )


def stock_balances(products: DataFrame, allocations: DataFrame) -> DataFrame:
    """Add ``opening_stock``, ``allocated``, ``unmet`` and ``remaining`` units to the products."""

    def sum_units(outcome: str) -> Column:
        return F.sum(when(col("outcome") == outcome, col("quantity")))

    allocation_totals = allocations.groupBy("product_id").agg(
        sum_units(ACCEPTED).alias("allocated"), sum_units(SHORT).alias("unmet")
    )
    inventory = products.withColumn(
        "opening_stock", zeroifnull("current_stock").cast("long")
    )
    balances = inventory.join(allocation_totals, "product_id", "left").fillna(
        0, ["allocated", "unmet"]
    )
    return balances.withColumn("remaining", col("opening_stock") - col("allocated"))


def remaining_stock(products: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return the stock balance per product, plus a grand total row with a null product id."""
    measures = ("opening_stock", "allocated", "unmet", "remaining")
    return aggregate_with_totals(
        stock_balances(products, allocations),
        [["product_id"]],
        *(sum_or_zero(measure).alias(measure) for measure in measures),
    ).drop(DEPTH)


def _with_block_opening_stock(queue: DataFrame, order: Sequence[str]) -> DataFrame:
    """Set ``stock`` to the product's opening stock for each block.

    While stock covers a block's total demand, a running sum gives the next opening stock. Only the
    first block with a shortfall is allocated line by line, and the next pass resumes after it.
    Little stock remains by then, so two or three passes are usually enough.

    Every table broadcast here has at most two rows per block.
    """
    block_ranges = get_boundary_key_rows(queue).groupBy("product_id", "stock")
    block_ranges = block_ranges.agg(
        F.min(BLOCK).alias("from_block"), F.max(BLOCK).alias("to_block")
    )
    pending = block_ranges.filter(col("from_block") < col("to_block")).drop("to_block")
    pending = pending.dropna(subset=["stock"])
    if pending.isEmpty():
        return queue

    requests = queue.select(*_PIECE, *order, "wanted")
    resolved_blocks = []
    while True:
        opening_stock = materialize(
            _compute_opening_stock_until_shortfall(requests, pending), "block-stock"
        )
        resolved_blocks.append(
            opening_stock.select(*_PIECE, col("stock").alias("block_stock"))
        )
        shortfall_blocks = opening_stock.filter(
            col("demand") > greatest("stock", lit(0))
        )
        if shortfall_blocks.isEmpty():
            break
        allocations = _allocate_within_blocks(
            requests.join(broadcast(shortfall_blocks), _PIECE), order
        )
        pending = allocations.groupBy("product_id").agg(
            F.min(_stock_after_allocation()).alias("stock"),
            (F.max(BLOCK) + 1).alias("from_block"),
        )
    joined = queue.join(broadcast(union_by_name(resolved_blocks)), _PIECE, "left")
    return joined.withColumn("stock", coalesce("block_stock", "stock")).drop(
        "block_stock"
    )


def _compute_opening_stock_until_shortfall(
    requests: DataFrame, pending: DataFrame
) -> DataFrame:
    """Compute opening ``stock`` and ``demand`` per pending block, through the first shortfall."""
    stock = col("stock")
    pending_requests = requests.join(broadcast(pending), "product_id")
    block_demand = (
        pending_requests.filter(col(BLOCK) >= col("from_block"))
        .groupBy(*_PIECE, "stock")
        .agg(sum_or_zero(when(col("wanted") <= stock, col("wanted"))).alias("demand"))
    )
    prior_demand = F.sum("demand").over(
        Window.partitionBy("product_id").orderBy(BLOCK)
    ) - col("demand")
    block_demand = block_demand.withColumn("taken", prior_demand)
    resolved_blocks = block_demand.filter(col("taken") <= greatest(stock, lit(0)))
    return resolved_blocks.select(
        *_PIECE, (stock - col("taken")).alias("stock"), "demand"
    )


def _allocate_within_blocks(queue: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``stock_before`` to each line, starting from the opening ``stock`` of its block."""
    stock = col("stock")
    requested_qty = col("wanted")
    running_demand = col("demand_so_far")
    running_window = Window.partitionBy(*_PIECE).orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # A line that exceeds the opening stock is always short and does not affect other lines.
    eligible_qty = when(requested_qty <= stock, requested_qty).otherwise(0)
    is_covered = running_demand <= greatest(stock, lit(0))
    allocated_before = when(is_covered, running_demand - eligible_qty).otherwise(
        F.max(when(is_covered, running_demand)).over(running_window)
    )
    balances = queue.withColumn(
        "demand_so_far", F.sum(eligible_qty).over(running_window)
    )
    balances = balances.withColumn("stock_before", stock - allocated_before)

    is_unresolved = ~is_covered & (col("stock_before") > 0)
    unresolved = balances.filter(is_unresolved).sortWithinPartitions(*_PIECE, *order)
    ship_package(queue.sparkSession)
    return balances.filter(~is_unresolved).union(
        unresolved.mapInArrow(_walk, unresolved.schema)
    )


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recompute ``stock_before`` sequentially, starting from each block's first shortfall."""
    current_key, remaining = None, None
    for batch in batches:
        stock_before = []
        columns = (
            batch[name].to_pylist() for name in (*_PIECE, "stock_before", "wanted")
        )
        for product_id, block, stock_at_shortfall, requested_qty in zip(*columns):
            if (product_id, block) != current_key:
                current_key = (product_id, block)
                remaining = stock_at_shortfall
            stock_before.append(remaining)
            if requested_qty is not None and requested_qty <= remaining:
                remaining -= requested_qty
        column_index = batch.schema.get_field_index("stock_before")
        yield batch.set_column(
            column_index, "stock_before", pa.array(stock_before, pa.int64())
        )


def _stock_after_allocation() -> Column:
    requested_qty = col("wanted")
    stock_before = col("stock_before")
    return when(requested_qty <= stock_before, stock_before - requested_qty).when(
        requested_qty.isNotNull(), stock_before
    )
