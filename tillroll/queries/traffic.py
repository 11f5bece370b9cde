"""Traffic queries: device metrics, funnels, page flow and approximate visitor counts."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import visitor_counts
from tillroll.operators import estimates, funnel, occupancy, page_flow
from tillroll.queries.common import (
    WITH_CURRENT_ROWS,
    result,
    sql_half_even,
    sql_half_up,
)
from tillroll.shop import open_shop
from tillroll.sources.scratch import create_scratch_dir

_WITH_STAGES = f"""{WITH_CURRENT_ROWS}, stages AS (
    SELECT unnest([1, 2, 3, 4]) AS stage_no, unnest(counts) AS n, counts[1] AS started
    FROM (SELECT [count(*), count(*) FILTER (len(page_views) > 1),
                  count(*) FILTER (conversion_status IN ('abandoned', 'converted')),
                  count(*) FILTER (conversion_status = 'converted')] AS counts
          FROM session_rows)
)"""


def _build_breakdown_sql(missing: str, places: int) -> str:
    return f"""{WITH_CURRENT_ROWS}, counts AS (
    SELECT dimension, coalesce(label, '{missing}') AS "value", count(*) AS n,
           count(*) FILTER (conversion_status = 'converted') AS conversions
    FROM (SELECT unnest(['device', 'referrer', 'status']) AS dimension, conversion_status,
                 unnest([device_profile.type, referrer, conversion_status]) AS label
          FROM session_rows)
    GROUP BY 1, 2
)
SELECT dimension, "value",
       row_number() OVER (PARTITION BY dimension ORDER BY conversions / n DESC, "value")::INT
           AS rank,
       n AS sessions, conversions,
       {sql_half_even("100 * conversions", "n", places)} AS conversion_rate
FROM counts
"""


def _get_traffic_mix(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.aggregate_traffic(open_shop(spark, folder).session_rows)


def device_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conversion rate and average session duration per device type."""
    return result(funnel.device_conversion(open_shop(spark, folder).sessions))


DEVICE_CONVERSION_SQL = f"""{WITH_CURRENT_ROWS}, devices AS (
    SELECT device_profile.type AS device_type, count(*) AS total_sessions,
           count(*) FILTER (conversion_status = 'converted') AS conversions,
           sum(duration_seconds) AS length, count(duration_seconds) AS timed
    FROM sessions GROUP BY 1
)
SELECT device_type, total_sessions, conversions,
       {sql_half_up("100 * conversions", "total_sessions", 2)} AS conversion_rate,
       {sql_half_up("length", "timed", 0)}::BIGINT AS avg_duration_seconds
FROM devices
"""


def device_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of sessions per device type."""
    return result(funnel.device_share(_get_traffic_mix(spark, folder)))


DEVICE_SHARE_SQL = f"""{WITH_CURRENT_ROWS}, devices AS (
    SELECT coalesce(device_profile.type, 'unknown') AS device_type, count(*) AS n,
           sum(count(*)) OVER () AS whole
    FROM session_rows GROUP BY 1
)
SELECT device_type, n AS sessions, {sql_half_even("100 * n", "whole", 1)} AS percentage
FROM devices
"""


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions at each of the four funnel stages, from visit to purchase."""
    return result(funnel.conversion_funnel(_get_traffic_mix(spark, folder)))


CONVERSION_FUNNEL_SQL = f"""{_WITH_STAGES}
SELECT stage_no, {list(funnel.STAGE_NAMES)}[stage_no] AS stage, n AS sessions,
       {sql_half_even("100 * n", "started", 1)} AS "percent"
FROM stages
"""


def funnel_drop_off(spark: SparkSession, folder: str) -> DataFrame:
    """Return the funnel scaled to 100,000 sessions, with the drop-off between stages."""
    return result(
        funnel.funnel_drop_off(_get_traffic_mix(spark, folder)).drop("stage_no")
    )


FUNNEL_DROP_OFF_SQL = f"""{_WITH_STAGES}, scaled AS (
    SELECT *, lag(per_100k) OVER (ORDER BY stage_no) AS previous
    FROM (SELECT stage_no, n * 100000 // nullif(started, 0) AS per_100k FROM stages)
)
SELECT {list(funnel.STAGE_LABELS)}[stage_no] AS stage, per_100k,
       {sql_half_even("100 * (previous - per_100k)", "previous", 1)} AS drop_pct,
       if(stage_no = 4, {sql_half_even("per_100k", "1000", 2)}, NULL) AS overall_pct
FROM scaled
"""


def conversion_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Rank devices and referrers by conversion rate, and count sessions per status."""
    return result(funnel.conversion_breakdown(_get_traffic_mix(spark, folder)))


CONVERSION_BREAKDOWN_SQL = _build_breakdown_sql(missing="", places=2)


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return device and referrer conversion rates for charts (one decimal, nulls labeled)."""
    return result(funnel.channel_performance(_get_traffic_mix(spark, folder)))


CHANNEL_PERFORMANCE_SQL = f"""{_build_breakdown_sql(missing="unknown", places=1)}
WHERE dimension <> 'status'
"""


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transition counts and probabilities between page types."""
    return page_flow.page_transitions(open_shop(spark, folder).session_versions)


_WITH_VIEWS = f"""{WITH_CURRENT_ROWS}, visited AS (
    SELECT session_id, place, page.*
    FROM (SELECT session_id, unnest(page_views) AS page,
                 generate_subscripts(page_views, 1) AS place FROM sessions)
)"""

PAGE_TRANSITIONS_SQL = f"""{_WITH_VIEWS}
SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM (SELECT lag(page_type, 1, 'start') OVER (PARTITION BY session_id ORDER BY place) AS from_page,
             page_type AS to_page
      FROM visited WHERE page_type IS NOT NULL)
GROUP BY from_page, to_page
"""


def entry_and_exit_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return entries, exits, bounces and average view duration per page type."""
    return page_flow.entry_and_exit_pages(open_shop(spark, folder).session_versions)


ENTRY_AND_EXIT_PAGES_SQL = f"""{WITH_CURRENT_ROWS}, pages AS (
    SELECT page.page_type, page.view_duration,
           place = min(place) OVER (PARTITION BY session_id) AS is_first,
           place = max(place) OVER (PARTITION BY session_id) AS is_last
    FROM (SELECT session_id, unnest(page_views) AS page, generate_subscripts(page_views, 1) AS place
          FROM sessions)
    WHERE page.page_type IS NOT NULL
)
SELECT page_type, count(*) AS views, count(*) FILTER (is_first) AS entries,
       count(*) FILTER (is_last) AS exits, count(*) FILTER (is_first AND is_last) AS bounces,
       exits / views AS exit_rate, avg(view_duration) AS avg_view_seconds
FROM pages GROUP BY page_type
"""


def page_flow_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability of reaching the confirmation page from each page type."""
    return page_flow.page_flow_conversion(open_shop(spark, folder).session_versions)


def ordered_page_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count sessions per device reaching product page, cart, checkout and confirmation in order."""
    return page_flow.ordered_page_funnel(open_shop(spark, folder).session_versions)


def _build_next_step_sql(previous_cte: str, page_type: str) -> str:
    return f"""
    SELECT session_id, device_type, step_no + 1 AS step_no, min(v.place) AS place
    FROM {previous_cte} b JOIN visited v USING (session_id)
    WHERE v.place > b.place AND v.page_type = '{page_type}' GROUP BY 1, 2, 3"""


ORDERED_PAGE_FUNNEL_SQL = f"""{_WITH_VIEWS}, s0 AS (
    SELECT session_id, device_profile.type AS device_type, 0 AS step_no, 0 AS place FROM sessions
), s1 AS ({_build_next_step_sql("s0", "product_detail")}
), s2 AS ({_build_next_step_sql("s1", "cart")}
), s3 AS ({_build_next_step_sql("s2", "checkout")}
), s4 AS ({_build_next_step_sql("s3", "confirmation")})
SELECT device_type, step.n AS step_no, page_type, count(*) FILTER (r.step_no = step.n) AS sessions,
       count(*) FILTER (r.step_no = step.n) / nullif(count(*) FILTER (r.step_no = step.n - 1), 0)
           AS step_rate
FROM (FROM s0 UNION ALL FROM s1 UNION ALL FROM s2 UNION ALL FROM s3 UNION ALL FROM s4) r,
     (VALUES (1, 'product_detail'), (2, 'cart'), (3, 'checkout'), (4, 'confirmation'))
         step(n, page_type)
GROUP BY 1, 2, 3
"""


def product_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return view-to-cart and cart-to-purchase conversion per product."""
    return page_flow.product_funnel(open_shop(spark, folder).session_versions)


PRODUCT_FUNNEL_SQL = f"""{_WITH_VIEWS}, viewed AS (
    SELECT product_id, count(*) AS n, sum(view_duration) AS length,
           count(DISTINCT session_id) AS viewers
    FROM visited WHERE page_type = 'product_detail' AND product_id IS NOT NULL GROUP BY product_id
), carted AS (
    SELECT line.key AS product_id, count(*) AS carts,
           count(*) FILTER (conversion_status = 'converted') AS bought
    FROM (SELECT conversion_status, unnest(map_entries(cart_contents)) AS line FROM sessions)
    WHERE line.value.quantity > 0 GROUP BY 1
)
SELECT product_id, coalesce(n, 0) AS views, coalesce(length, 0)::BIGINT AS view_seconds,
       coalesce(viewers, 0) AS viewing_sessions, coalesce(carts, 0) AS cart_sessions,
       coalesce(bought, 0) AS converted_sessions, coalesce(carts, 0) / viewers AS cart_rate,
       bought / carts AS purchase_rate
FROM viewed FULL JOIN carted USING (product_id)
"""


def approx_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, monthly and total unique visitors per referrer from stored daily sketches."""
    return visitor_counts.run(
        open_shop(spark, folder).sessions, create_scratch_dir(spark, "visitors")
    )


def approx_top_viewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find products with at least 0.1% of all product views, using bounded memory."""
    return estimates.approx_top_viewed_products(
        open_shop(spark, folder).session_versions
    )


def sampled_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the funnel from an unbiased sample of 10,000 sessions."""
    return estimates.sampled_funnel(open_shop(spark, folder).session_rows)


def concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak and average number of concurrent sessions per hour."""
    return occupancy.concurrent_sessions(open_shop(spark, folder).sessions)


CONCURRENT_SESSIONS_SQL = f"""{WITH_CURRENT_ROWS}, stays AS (
    SELECT hour_start, greatest(start_time, hour_start) AS since,
           least(end_time, hour_start + INTERVAL 1 HOUR) AS till
    FROM (SELECT *, unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR))
                        AS hour_start
          FROM sessions WHERE end_time > start_time)
), peaks AS (
    SELECT hour_start, moment, count(*) AS crowd
    FROM (SELECT DISTINCT hour_start, since AS moment FROM stays) JOIN stays USING (hour_start)
    WHERE since <= moment AND moment < till GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY crowd DESC, moment) = 1
)
SELECT hour_start, count(*) AS sessions, crowd AS peak_sessions, moment AS peak_at,
       sum(date_diff('microsecond', since, till)) / 3.6e9 AS avg_sessions
FROM stays JOIN peaks USING (hour_start) GROUP BY ALL
"""
