import random
from collections import Counter

import pytest

from tests.support import assert_same_rows, make_df, rows, session, write_tables
from tillroll.plans import chains
from tillroll.queries import traffic


def test_hitting_probabilities_match_fixed_point_iteration(spark, tmp_path):
    rng = random.Random(1)
    pages = ["home", "cart", "Cart", "failure", "", "confirmation", None]
    paths = [rng.choices(pages, k=rng.randint(0, 7)) for _ in range(120)] + [
        ["dead end"]
    ]
    sessions = [
        session(f"s{n}", pages=path, load_seq=n + 1) for n, path in enumerate(paths)
    ]
    superseded = session("s0", pages=["gone"], load_seq=0)
    no_pages = session("blank", page_views=None, load_seq=999)
    folder = write_tables(
        tmp_path, shop_sessions=[*sessions, superseded, no_pages, no_pages]
    )

    transition_counts = Counter()
    outgoing_counts = Counter()
    for path in [*paths, []]:
        states = ["start", *(page for page in path if page is not None), None]
        states = (
            states[: states.index("confirmation") + 1]
            if "confirmation" in states
            else states
        )
        transition_counts.update(zip(states, states[1:]))
        outgoing_counts.update(states[:-1])
    hitting_probs = Counter()
    for _ in range(2000):
        previous_probs, hitting_probs = hitting_probs, Counter(confirmation=1.0)
        for (state, next_state), count in transition_counts.items():
            hitting_probs[state] += (
                count / outgoing_counts[state] * previous_probs[next_state]
            )

    expected = [
        (page, count, hitting_probs[page]) for page, count in outgoing_counts.items()
    ]
    assert ("dead end", 1, 0.0) in expected
    assert_same_rows(rows(traffic.page_flow_conversion(spark, folder)), expected)


def test_self_loops_and_slow_cycles_converge_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(chains, "_MAX_ROUNDS", 20)
    transitions = [("loop", "loop", 0.999), ("loop", "goal", 0.001)]
    transitions += [
        ("a", "b", 0.9999),
        ("a", "goal", 0.0001),
        ("b", "a", 0.9997),
        ("b", "exit", 0.0003),
    ]
    transitions += [
        ("x", "y", 1.0),
        ("y", "z", 1.0),
        ("z", "x", 0.9),
        ("z", "loop", 0.03),
        ("z", None, 0.07),
    ]
    result_df = chains.compute_hitting_probabilities(
        make_df(spark, "state string, next string, chance double", transitions), "goal"
    )
    prob_a = 0.0001 / (1 - 0.9999 * 0.9997)
    expected = {
        "loop": 1.0,
        "a": prob_a,
        "b": 0.9997 * prob_a,
        "x": 0.3,
        "y": 0.3,
        "z": 0.3,
    }
    assert dict(rows(result_df)) == pytest.approx(expected, rel=1e-11)


def test_page_flow_is_empty_without_sessions(spark, tmp_path):
    assert rows(traffic.page_flow_conversion(spark, write_tables(tmp_path))) == []
