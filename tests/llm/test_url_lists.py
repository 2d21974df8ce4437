"""Tests for URL blocklists and allowlists. The sites and lists are synthetic test data."""

import random
from datetime import datetime, timedelta, timezone

from ledgerloom.llm.url_lists import (
    ACTIONS,
    flag_blocked_urls,
    build_validity_intervals,
)
from tests.llm.support import (
    preserves_clashing_columns,
    get_executed_plan,
    table,
    with_clashing_columns,
)
from tests.support import values


def day_timestamp(day_offset):
    return (
        None
        if day_offset is None
        else datetime(1969, 10, 1, tzinfo=timezone.utc) + timedelta(days=day_offset)
    )


def make_rule_history_df(spark, entries):
    rows = [
        (pattern, action, day_timestamp(start), day_timestamp(end))
        for pattern, action, start, end in entries
    ]
    return table(
        spark,
        "pattern string, action string, effective_at timestamp, expires_at timestamp",
        rows,
    )


def make_captures_df(spark, captures):
    rows = [
        (capture_id, url, day_timestamp(fetch_day))
        for capture_id, (url, fetch_day) in enumerate(captures)
    ]
    return table(spark, "capture_id long, url string, fetched_at timestamp", rows)


def test_builds_disjoint_validity_intervals(spark):
    entries = [
        ("a.test", "block", 1, None),
        ("a.test", "block", 1, None),
        ("HTTP://A.test/", "allow", 1, None),
        ("a.test", "remove", 100, None),
        ("*.a.test", "Block", 200, 210),
        ("a.test", "allow", 300, None),
        ("b.test", "block", 5, 5),
        (None, "block", 1, None),
        ("c.test", "maybe", 1, None),
        ("c.test", "block", None, 9),
    ]
    assert values(
        build_validity_intervals(make_rule_history_df(spark, entries)),
        "valid_from",
        "valid_to",
        "pattern",
        "action",
    ) == [
        (day_timestamp(1), day_timestamp(100), "a.test", "block"),
        (day_timestamp(200), day_timestamp(210), "a.test", "block"),
        (day_timestamp(300), None, "a.test", "allow"),
    ]


def test_urls_match_on_whole_domain_labels_and_path_segments(spark):
    entries = [
        ("bad.test", "block", 10, 20),
        ("bad.test/help", "allow", 0, None),
        ("ok.test/ads", "block", 0, None),
        ("0.1", "block", 0, None),
    ]
    expected = {
        ("https://bad.test", 9): False,
        ("https://bad.test", 10): True,
        ("https://bad.test", 20): False,
        ("HTTP://me@WWW.Bad.Test.:80/x?y#z", 15): True,
        ("https://notbad.test/bad.test", 15): False,
        ("https://bad.test/help/me", 15): False,
        ("https://bad.test/helper", 15): True,
        ("https://ok.test//%61ds/%zz%ff+", 15): True,
        ("https://ok.test/?/ads", 15): False,
        ("ok.test/ads", 15): True,
        ("https://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, 15): True,
        ("http://10.0.0.1/", 15): False,
        (None, 15): False,
        ("", 15): False,
        ("://", 15): False,
        ("https://bad.test", None): False,
    }
    captures_df = with_clashing_columns(
        make_captures_df(spark, [*expected, *expected]), "blocked"
    )
    flagged_df = flag_blocked_urls(captures_df, make_rule_history_df(spark, entries))
    assert values(flagged_df, "capture_id", "blocked") == list(
        enumerate([*expected.values()] * 2)
    )
    assert preserves_clashing_columns(
        flagged_df, captures_df
    ) and "Python" not in get_executed_plan(flagged_df)


def test_matched_rules_equal_point_in_time_reference(spark, without_broadcasts):
    rng = random.Random(3)
    patterns = [
        host + path for host in ("a.test", "x.a.test") for path in ("", "/p", "/p/q")
    ]
    starts = [rng.randrange(400) for _ in range(300)]
    entries = [
        (
            rng.choice(patterns),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + 3]),
        )
        for start in starts
    ]
    captures = [(rng.choice(patterns), rng.randrange(-5, 420)) for _ in range(1500)]

    def find_active_rule(url, fetch_day):
        for pattern in reversed([pattern for pattern in patterns if pattern in url]):
            history = [
                (start, ACTIONS.index(action), end or 999)
                for rule_pattern, action, start, end in entries
                if rule_pattern == pattern
            ]
            _, action_index, end = max(
                (entry for entry in history if entry[0] <= fetch_day), default=(0, 0, 0)
            )
            if action_index and fetch_day < end:
                return pattern, ACTIONS[action_index]
        return None, None

    flagged_df = flag_blocked_urls(
        make_captures_df(spark, captures), make_rule_history_df(spark, entries)
    )
    expected = [
        (capture_id, *find_active_rule(*capture))
        for capture_id, capture in enumerate(captures)
    ]
    assert values(flagged_df, "capture_id", "matched_pattern", "action") == expected


def test_empty_rules_block_nothing_and_empty_captures_return_no_rows(spark):
    assert values(
        flag_blocked_urls(
            make_captures_df(spark, [("a.test", 1)]), make_rule_history_df(spark, [])
        ),
        "blocked",
    ) == [False]
    assert flag_blocked_urls(
        make_captures_df(spark, []),
        make_rule_history_df(spark, [("a.test", "block", 1, None)]),
    ).isEmpty()
