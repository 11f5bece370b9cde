import re
from pathlib import Path

import pytest

from tests.support import write_files
from tillroll import cli
from tillroll.sources.outputs import read_output


def test_load_review_and_sql_commands_end_to_end(spark, tmp_path, capsys):
    session = {"session_id": "s1", "user_id": "u1", "start_time": "2025-01-10T12:00:00"}
    delivery_dir = write_files(
        tmp_path / "delivery",
        {
            "categories.json": '[{"category_id": "c1"}]',
            "products.json": '[{"product_id": "p1", "is_active": true}]',
            "users.json": '[{"user_id": "u1"}]',
            "transactions.json": '[{"transaction_id": "t1", "user_id": "u1", "total": 12.5}]',
            "sessions_0.json": [session],
        },
    )
    store_dir = str(tmp_path / "store")
    review_dir = str(tmp_path / "review")
    cli.main(["load-entities", delivery_dir, store_dir])
    cli.main(["create-session-store", store_dir])
    cli.main(["load-sessions", delivery_dir, store_dir])
    cli.main(["compact-store", store_dir])
    cli.main(["business-review", store_dir, review_dir])
    metrics = read_output(spark, review_dir, "dashboard").first()
    assert (metrics.total_revenue, metrics.active_products, metrics.total_sessions) == (
        12.5,
        1,
        1,
    )

    capsys.readouterr()
    cli.main(
        [
            "sql",
            store_dir,
            "SELECT total * 2 FROM transactions JOIN sessions USING (user_id)",
        ]
    )
    assert "25.00" in capsys.readouterr().out


def test_query_command_applies_arguments_without_modifying_store(
    spark, tmp_path, capsys
):
    items = [{"product_id": f"p{n}", "quantity": n} for n in range(1, 6)]
    sessions = [
        {
            "session_id": f"s{n}",
            "user_id": f"u{n % 2}",
            "start_time": f"2025-01-1{n}T12:00:00",
            "device_profile": {"type": "tablet"},
        }
        for n in range(6)
    ]
    delivery_dir = write_files(
        tmp_path / "delivery",
        {
            "categories.json": "[]",
            "products.json": items,
            "users.json": "[]",
            "transactions.json": [{"transaction_id": "t1", "items": items}],
            "sessions_0.json": sessions,
        },
    )
    store_dir = str(tmp_path / "store")
    cli.main(["load-entities", delivery_dir, store_dir])
    cli.main(["create-session-store", store_dir])
    cli.main(["load-sessions", delivery_dir, store_dir])
    stored_files = sorted(Path(store_dir).rglob("*"))

    def query_matches(pattern, query_name, *args):
        capsys.readouterr()
        cli.main(["query", query_name, store_dir, *args])
        return re.findall(pattern, capsys.readouterr().out)

    assert query_matches(r"p\d", "top_selling_products", "--limit", "3") == [
        "p5",
        "p4",
        "p3",
    ]
    assert query_matches(
        r"s\d", "user_sessions", "--user-id", "u1", "--limit", "2"
    ) == ["s1", "s3"]
    assert query_matches(r"s\d", "user_sessions", "--user-id", "nobody") == []
    assert query_matches(
        r"s\d", "session_details", "--row-key", "u0_2025-01-14T12:00:00"
    ) == ["s4"]
    assert query_matches(r"tablet\| *(\d+)", "device_conversion") == ["6"]
    assert sorted(Path(store_dir).rglob("*")) == stored_files


def test_incomplete_load_exits_with_error(spark, tmp_path, capsys):
    delivery_dir = write_files(
        tmp_path / "delivery", {"users.json": '[{"user_id": "u1"}]'}
    )
    with pytest.raises(SystemExit, match="not every entity"):
        cli.main(["load-entities", delivery_dir, str(tmp_path / "store")])
    assert "stopped" in capsys.readouterr().out


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_help_prints_usage(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: tillroll {command}" in capsys.readouterr().out
