"""Page navigation and funnel metrics, computed from the latest version of each nested session."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_position,
    array_prepend,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    lit,
    map_filter,
    map_keys,
    nullifzero,
    posexplode,
    size,
    try_divide,
    when,
    zeroifnull,
)

from tillroll.functions.numbers import sum_or_zero
from tillroll.operators.cleaning import get_latest_sessions
from tillroll.plans.chains import compute_hitting_probabilities
from tillroll.plans.lookup import join_dimension
from tillroll.sources.scratch import materialize
from tillroll.vocabulary import (
    CONFIRMATION_PAGE,
    PRODUCT_PAGE,
    PURCHASE_PATH,
    is_converted,
)

# Initial state that precedes a session's first page view.
START_STATE = "start"


def page_path() -> Column:
    """Return a session's non-null page types in visit order, or an empty array if it has none."""
    return coalesce(array_compact("page_views.page_type"), array())


def product_views() -> Column:
    """Return a session's product page views, each with ``product_id`` and ``view_duration``."""
    views = _prune_page_view_fields("page_type", "product_id", "view_duration")
    return F.filter(
        views,
        lambda view: (view["page_type"] == PRODUCT_PAGE)
        & view["product_id"].isNotNull(),
    )


def page_transitions(sessions: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between page types, excluding site exits."""
    transitions = _extract_transitions(
        get_latest_sessions(sessions, page_path().alias("path"))
    )
    return _compute_transition_probabilities(
        transitions.filter(col("next").isNotNull())
    ).select(
        col("state").alias("from_page"),
        col("next").alias("to_page"),
        col("count").alias("transitions"),
        col("chance").alias("probability"),
    )


def entry_and_exit_pages(sessions: DataFrame) -> DataFrame:
    """Compute entries, exits, bounces and average view duration per page type.

    A bounce is a single-page session. Views with a null page type are ignored.
    """
    views = _prune_page_view_fields("page_type", "view_duration")
    valid_views = F.filter(views, lambda view: view["page_type"].isNotNull())
    pages = get_latest_sessions(sessions, valid_views.alias("views")).select(
        size("views").alias("length"), posexplode("views").alias("at", "view")
    )
    is_first = col("at") == 0
    is_last = col("at") == col("length") - 1
    return pages.groupBy("view.page_type").agg(
        count("*").alias("views"),
        count_if(is_first).alias("entries"),
        count_if(is_last).alias("exits"),
        count_if(is_first & is_last).alias("bounces"),
        (count_if(is_last) / count("*")).alias("exit_rate"),
        avg("view.view_duration").alias("avg_view_seconds"),
    )


def page_flow_conversion(
    sessions: DataFrame, goal: str = CONFIRMATION_PAGE
) -> DataFrame:
    """Compute each page type's probability of reaching ``goal`` from the observed transitions."""
    paths = get_latest_sessions(sessions, page_path().alias("path"))
    prefix_length = coalesce(nullifzero(array_position("path", goal)), size("path"))
    truncated_paths = paths.select(
        F.slice("path", 1, prefix_length.cast("int")).alias("path")
    )
    transitions = _compute_transition_probabilities(
        _extract_transitions(truncated_paths).filter(col("state") != goal)
    )
    outgoing_counts = transitions.select("state", "departures").distinct()
    return outgoing_counts.join(
        compute_hitting_probabilities(transitions, goal), "state"
    ).select(
        col("state").alias("page"),
        "departures",
        col("probability").alias("reach_probability"),
    )


def ordered_page_funnel(
    sessions: DataFrame, steps: Sequence[str] = PURCHASE_PATH
) -> DataFrame:
    """Count sessions per device that reach each of ``steps`` in order, ignoring other pages."""

    def advance_step(acc: Column, page: Column) -> Column:
        return when(page == get(lit(list(steps)), acc), acc + 1).otherwise(acc)

    steps_reached = zeroifnull(aggregate("page_views.page_type", lit(0), advance_step))
    step_counts = [count_if(col("reached") >= step) for step in range(len(steps) + 1)]
    device_steps = (
        get_latest_sessions(sessions, "device_type", steps_reached.alias("reached"))
        .groupBy("device_type")
        .agg(array(step_counts).alias("at_least"))
        .select("*", posexplode(lit(list(steps))).alias("before", "page_type"))
    )
    step_no = col("before") + 1
    current_count = get("at_least", step_no)
    previous_count = get("at_least", "before")
    return device_steps.select(
        "device_type",
        step_no.alias("step_no"),
        "page_type",
        current_count.alias("sessions"),
        try_divide(current_count, previous_count).alias("step_rate"),
    )


def product_funnel(sessions: DataFrame) -> DataFrame:
    """Compute the view, cart and purchase funnel for each product viewed or added to a cart."""
    in_cart = map_filter("cart_contents", lambda _, line: line["quantity"] > 0)
    latest_sessions = get_latest_sessions(
        sessions,
        coalesce(product_views(), array()).alias("views"),
        coalesce(map_keys(in_cart), array()).alias("carted"),
        is_converted().alias("converted"),
    )
    # Build one array per session: all views, then cart products, then distinct viewed products.
    # Views come first so that the zipped durations align with them and are null for the rest.
    product_ids = concat(
        "views.product_id", "carted", array_distinct("views.product_id")
    )
    interactions = latest_sessions.select(
        "converted",
        size("views").alias("views_end"),
        (size("views") + size("carted")).alias("carts_end"),
        posexplode(arrays_zip(product_ids.alias("product_id"), "views.view_duration")),
    )
    is_view = col("pos") < col("views_end")
    is_unique_view = col("pos") >= col("carts_end")
    is_cart_item = ~is_view & ~is_unique_view
    product_stats = interactions.groupBy("col.product_id").agg(
        count_if(is_view).alias("views"),
        sum_or_zero("col.view_duration").alias("view_seconds"),
        count_if(is_unique_view).alias("viewing_sessions"),
        count_if(is_cart_item).alias("cart_sessions"),
        count_if(is_cart_item & col("converted")).alias("converted_sessions"),
    )
    return product_stats.withColumns(
        {
            "cart_rate": try_divide("cart_sessions", "viewing_sessions"),
            "purchase_rate": try_divide("converted_sessions", "cart_sessions"),
        }
    )


def _prune_page_view_fields(*fields: str) -> Column:
    """Project page views to ``fields``, selecting each separately for nested schema pruning."""
    return arrays_zip(*(col("page_views")[field].alias(field) for field in fields))


def _extract_transitions(paths: DataFrame) -> DataFrame:
    """Return one (``state``, ``next``) row per transition. ``next`` is null for a site exit."""
    states = array_prepend("path", START_STATE)
    return paths.select(inline(arrays_zip(states, "path")).alias("state", "next"))


def _compute_transition_probabilities(transitions: DataFrame) -> DataFrame:
    counts = materialize(transitions.groupBy("state", "next").count(), "moves")
    outgoing_counts = counts.groupBy("state").agg(F.sum("count").alias("departures"))
    probability = col("count") / col("departures")
    return join_dimension(counts, outgoing_counts, ["state"]).withColumn(
        "chance", probability
    )
