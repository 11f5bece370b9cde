"""Test that query plans prune columns, push down filters and avoid operators that do not scale."""

import re

import pytest

from tests.support import get_executed_plan
from tillroll.queries import baskets, cleaning, customers, sales, sessions, traffic


@pytest.fixture
def plan_of(scattered, data_dir):
    scattered.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return lambda query: get_executed_plan(query(scattered, str(data_dir / "sf0.001")))


@pytest.mark.parametrize(
    "query, fields",
    [
        (sales.revenue_by_payment_method, "transaction_id total payment_method"),
        (baskets.recommend_for_product, "transaction_id items product_id"),
        (
            traffic.ordered_page_funnel,
            "session_id device_profile type page_views page_type load_seq",
        ),
        (sessions.sample_user_ids, "user_id start_time load_seq"),
    ],
)
def test_scans_prune_unused_fields(plan_of, query, fields):
    [schema] = re.findall(r"ReadSchema: (\S+)", plan_of(query))
    assert re.findall(r"(\w+):", schema) == fields.split()


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_products,
        sales.business_dashboard,
        customers.percentile_segments,
        baskets.recommendations_per_product,
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_or_python_udf(plan_of, query):
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan_of(query))


def test_total_row_adds_no_extra_scan(plan_of):
    assert plan_of(sales.revenue_by_category).count("FileScan") == 3


@pytest.mark.parametrize(
    "query", [sales.category_performance, sales.top_selling_products]
)
def test_line_item_reports_prune_unit_price(plan_of, query):
    assert "unit_price" not in "".join(re.findall(r"ReadSchema: (\S+)", plan_of(query)))


@pytest.mark.parametrize("query", [sessions.verify_load, sessions.head_by_row_key])
def test_session_head_queries_push_down_user_id_filter(plan_of, query):
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(user_id,", plan_of(query))
