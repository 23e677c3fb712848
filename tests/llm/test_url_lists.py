"""Test the point-in-time URL list join against a changelog replay. All URLs are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta

from skyledger.llm.url_lists import match_captures_to_lists, build_validity_intervals
from tests.helpers import row_multiset, create_df

CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"
CHANGE_SCHEMA = "list_name string, pattern string, allows boolean, action string, changed_at timestamp_ntz"


def hour(offset: int) -> datetime:
    return datetime(2025, 3, 8) + timedelta(hours=offset)


def replay_list_changes(url: str, fetched_at: datetime, changes: list[tuple]) -> tuple:
    host, *path = url.split("/")
    entry_states = {}
    for *entry, action, changed_at in sorted(
        changes, key=lambda change: (change[4], change[3])
    ):
        if changed_at <= fetched_at:
            entry_states[*entry] = action == "add"
    matches = []
    for (list_name, pattern, allows), is_listed in entry_states.items():
        domain, *prefix = pattern.split("/")
        if (
            is_listed
            and f".{host}".endswith(f".{domain}")
            and path[: len(prefix)] == prefix
        ):
            matches.append((len(prefix), domain.count("."), allows, pattern, list_name))
    *_, allows, pattern, _ = max(matches, default=(True, None, None))
    return (
        url,
        fetched_at,
        ",".join(sorted({match[-1] for match in matches})),
        not allows,
        pattern,
    )


def test_join_matches_replay_of_random_changelogs(spark, many_tasks):
    rng = random.Random(0)
    hosts = ["a.example", "www.a.example", "x.www.a.example", "aa.example", "b.example"]

    def generate_url() -> str:
        return "/".join(
            [rng.choice(hosts), *rng.choices(["p", "pp"], k=rng.randrange(3))]
        )

    def generate_change() -> tuple:
        list_name = rng.choice("uvw")
        action = rng.choice(["add", "add", "remove"])
        return (
            list_name,
            generate_url(),
            list_name == "w",
            action,
            hour(6 * rng.randrange(16)),
        )

    changes = [generate_change() for _ in range(150)]
    captures = [(generate_url(), hour(3 * rng.randrange(-2, 40))) for _ in range(600)]
    result_df = match_captures_to_lists(
        create_df(spark, captures, CAPTURE_SCHEMA),
        create_df(spark, changes * 2, CHANGE_SCHEMA),
    )
    actual_df = result_df.selectExpr(
        *result_df.columns[:2], "array_join(lists, ',')", *result_df.columns[3:]
    )
    assert row_multiset(actual_df) == Counter(
        replay_list_changes(*capture, changes) for capture in captures
    )


def test_intervals_span_days_and_removal_takes_precedence_on_tie(spark):
    history = [
        ("add", 0),
        ("remove", 5),
        ("add", 9),
        ("remove", 99),
        ("add", 99),
        ("add", 200),
    ]
    changes = [
        ("spam", "*.A.example/", None, action, hour(offset))
        for action, offset in history
    ]
    changes += [
        ("spam", None, False, "add", hour(1)),
        ("spam", "a.example", False, "add", None),
    ]
    changes += [("spam", "a.example", False, None, hour(2))]
    intervals_df = build_validity_intervals(create_df(spark, changes, CHANGE_SCHEMA))
    expected_spans = [(hour(0), hour(5)), (hour(9), hour(99)), (hour(200), None)]
    assert row_multiset(intervals_df) == Counter(
        ("a.example", "spam", False, *span) for span in expected_spans
    )


def test_handles_edge_case_urls_column_collisions_and_empty_input(spark):
    expected_blocked = {
        " HTTPS://user:word@WWW.A.example.:8080//p/?q#f": True,
        "//a.example/p" + "/deep" * 20_000: True,
        "sub." * 5000 + "a.example/p": True,
        "http://a.example@b.example/p": False,
        "http://b.example/?to=a.example/p": False,
        "http://a.example/P": False,
        "http://[::1]/p": False,
        "": False,
        None: False,
    }
    rows = [(url, hour(1), "own", "old") for url in expected_blocked]
    rows += [("a.example/p", None, "own", "old")]
    captures_df = create_df(
        spark, rows, f"{CAPTURE_SCHEMA}, target string, blocked string"
    )
    changes_df = create_df(
        spark, [(None, "a.example/p", False, "add", hour(0))], CHANGE_SCHEMA
    )
    result_df = match_captures_to_lists(captures_df, changes_df)
    assert dict(result_df["url", "blocked"].collect()) == expected_blocked | {
        "a.example/p": False
    }
    assert row_multiset(result_df.select("target")) == {("own",): len(rows)}
    unmatched_df = match_captures_to_lists(captures_df, changes_df.limit(0))
    assert row_multiset(unmatched_df.select("blocked")) == {(False,): len(rows)}
    assert match_captures_to_lists(captures_df.limit(0), changes_df).isEmpty()
