"""Build session records with page views, carts and conversion status from raw events.

``visits`` has one row per tracked session. Events delivered more than once are deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    collect_set,
    explode,
    format_string,
    lit,
    map_from_entries,
    map_values,
    min_by,
    raise_error,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.text import first_match
from tillroll.functions.times import to_epoch_seconds
from tillroll.plans.ordered import NearestValue, RunningTotal, scan_in_order
from tillroll.plans.totals import union_by_name
from tillroll.vocabulary import (
    ABANDONED,
    BROWSED,
    CONVERTED,
    PRODUCT_PAGE,
    is_checkout_view,
)

# Spark rows are limited to 2 GB, and each page view takes about 100 bytes.
MAX_VIEWS = 10_000_000

_VISIT_COLUMNS = ("session_id", "user_id", "start_time", "end_time", "duration_seconds")
_VIEW_FIELDS = ("timestamp", "page_type", "product_id", "category_id", "view_duration")


def page_view_durations(page_events: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``view_no`` and ``view_duration``, the time until the next view in whole seconds.

    The last view lasts until the session ends. Its duration is 0 if the end time precedes the
    view, and null if the end time is unknown.
    """
    return (
        _union_views_with_end_markers(page_events, visits)
        .filter(~col("is_end"))
        .drop("is_end")
    )


def assemble_sessions(
    visits: DataFrame, page_events: DataFrame, max_views: int = MAX_VIEWS
) -> DataFrame:
    """Return one row per session with ordered ``page_views`` and sorted ``viewed_products``.

    A session with more than ``max_views`` views is too large for one row and fails the job with an
    error containing its ID. Use ``page_view_durations`` to get flat rows with no size limit.
    """
    timeline = _union_views_with_end_markers(page_events, visits)
    error_message = format_string(
        f"visit %s has over {max_views} page views", "session_id"
    )
    view_no = when(col("view_no") <= max_views, col("view_no"))
    view_no = view_no.otherwise(raise_error(error_message)).alias("view_no")
    view = when(~col("is_end"), struct(view_no, struct(*_VIEW_FIELDS).alias("view")))
    viewed_product = when(col("page_type") == PRODUCT_PAGE, col("product_id"))
    nested = timeline.groupBy("session_id").agg(
        sort_array(collect_list(view))["view"].alias("page_views"),
        sort_array(collect_set(viewed_product)).alias("viewed_products"),
    )
    duration = to_epoch_seconds(col("end_time")) - to_epoch_seconds(col("start_time"))
    return nested.join(
        visits.withColumn("duration_seconds", duration), "session_id"
    ).select(*_VISIT_COLUMNS, "page_views", "viewed_products")


def summarize_sessions(sessions: DataFrame) -> DataFrame:
    """Summarize each assembled session, with its page ``path`` and viewed products as strings."""
    return sessions.select(
        *_VISIT_COLUMNS,
        size("page_views.page_type").alias("page_count"),
        array_join("page_views.page_type", ">", "?").alias("path"),
        array_join("viewed_products", ",").alias("viewed_products"),
    )


def build_carts(cart_events: DataFrame) -> DataFrame:
    """Return the net quantity and first non-null price of each product remaining in each cart."""
    price_seq = when(col("price").isNotNull(), col("seq"))
    lines = (
        cart_events.dropna(subset=["product_id"])
        .distinct()
        .groupBy("session_id", "product_id")
        .agg(
            F.sum("quantity").alias("quantity"),
            min_by("price", price_seq).alias("price"),
        )
    )
    return lines.filter(col("quantity") > 0)


def nest_carts(cart_lines: DataFrame) -> DataFrame:
    """Collect each session's cart lines into a ``cart_contents`` map keyed by product ID."""
    entries = collect_list(struct("product_id", struct("quantity", "price")))
    contents = map_from_entries(sort_array(entries))
    return cart_lines.groupBy("session_id").agg(contents.alias("cart_contents"))


def explode_carts(sessions: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode carts into rows of ``session_id``, ``extra_cols``, product, quantity and price."""
    entries = explode("cart_contents").alias("product_id", "line")
    lines = sessions.select("session_id", *extra_cols, entries)
    return lines.select(
        "session_id", *extra_cols, "product_id", "line.quantity", "line.price"
    )


def cart_units() -> Column:
    """Return the total number of units in a session's cart."""
    quantities = map_values("cart_contents")["quantity"]
    return aggregate(
        quantities, lit(0).cast("long"), lambda acc, x: acc + zeroifnull(x)
    )


def with_checkout(visits: DataFrame, page_events: DataFrame) -> DataFrame:
    """Add a ``reached_checkout`` flag to ``visits``."""
    return _flag_visits(
        visits, page_events.filter(is_checkout_view()), "reached_checkout"
    )


def paid_at_checkout() -> Column:
    """Return whether a session reached checkout and paid. Apply ``with_checkout`` first."""
    return col("reached_checkout") & col("paid")


def classify_sessions(
    visits: DataFrame, page_events: DataFrame, cart_lines: DataFrame
) -> DataFrame:
    """Add ``has_cart``, ``reached_checkout`` and ``conversion_status`` to ``visits``.

    A session is converted if it has a cart, reached checkout and paid. Other sessions with a cart
    are classified as abandoned, and the rest as browsed.
    """
    flagged = with_checkout(_flag_visits(visits, cart_lines, "has_cart"), page_events)
    has_cart = col("has_cart")
    cases = [(CONVERTED, has_cart & paid_at_checkout()), (ABANDONED, has_cart)]
    return flagged.withColumn(
        "conversion_status", first_match(cases, otherwise=BROWSED)
    )


def _flag_visits(visits: DataFrame, events: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column indicating whether the session has any rows in ``events``."""
    flagged = events.select("session_id").distinct().withColumn(flag, lit(True))
    return visits.join(flagged, "session_id", "left").withColumn(
        flag, col(flag).isNotNull()
    )


def _union_views_with_end_markers(
    page_events: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return page views with durations, plus one ``is_end`` marker row per session.

    The marker sorts after the views, so last views and sessions without views need no special
    handling.
    """
    views = page_events.distinct().withColumns({"is_end": lit(False), "views": lit(1)})
    end_markers = visits.select("session_id", col("end_time").alias("timestamp"))
    timeline = scan_in_order(
        union_by_name(
            [views, end_markers.withColumns({"is_end": lit(True), "views": lit(0)})]
        ),
        keys=["session_id"],
        order=["is_end", "timestamp", "seq"],
        scans={
            "view_no": RunningTotal("views"),
            "left_at": NearestValue("timestamp", ahead=True),
        },
        sized_by=page_events,
    )
    seconds = to_epoch_seconds(col("left_at")) - to_epoch_seconds(col("timestamp"))
    duration = when(seconds < 0, 0).otherwise(seconds).alias("view_duration")
    return timeline.select(*page_events.columns, "is_end", "view_no", duration)
