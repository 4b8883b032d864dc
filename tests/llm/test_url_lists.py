"""Tests for URL blocklist matching. URLs and lists are synthetic, and timestamps are integers."""

import random

import pytest

from bondlake.llm.url_lists import match_captures_to_lists, build_validity_intervals
from tests.llm import support
from tests.support import collect_tuples


def make_intervals_df(spark, *changes: tuple):
    schema = "list_name string, pattern string, changed_at long, listed boolean"
    changes_df = spark.createDataFrame(list(changes), schema)
    return build_validity_intervals(
        support.with_conflicting_columns(changes_df, "valid_to")
    )


def make_captures_df(spark, *rows: tuple):
    return spark.createDataFrame(
        list(rows), "page_id long, url string, fetched_at long"
    )


def test_builds_validity_intervals_from_changes(spark):
    history = [
        (1, False),
        (2, True),
        (2, True),
        (3, True),
        (5, False),
        (6, False),
        (8, False),
    ]
    changes = [
        ("spam", "a.test", *change) for change in [*history, (8, True), (9, None)]
    ]
    changes += [("ads", "HTTP://A.test./x/", 4, True), ("ads", "b.test", None, True)]
    changes += [(None, "a.test", 1, True), ("ads", None, 1, True), ("ads", "", 1, True)]
    assert collect_tuples(make_intervals_df(spark, *changes)) == [
        ("ads", "a.test/x", 4, None),
        ("spam", "a.test", 2, 5),
        ("spam", "a.test", 8, None),
    ]


def test_handles_edge_case_rows_and_match_boundaries(spark):
    changes = [("spam", "bad.test", 10, True), ("spam", "bad.test", 20, False)]
    changes += [("ads", "m.bad.test/Ads", 0, True)]
    cases = [
        ("http://bad.test", 9, []),
        ("http://bad.test", 10, ["spam"]),
        ("https://user@WWW.Bad.Test.:8080/?q#f", 19, ["spam"]),
        ("http://bad.test", 20, []),
        ("http://notbad.test/bad.test", 15, []),
        ("http://bad.test@good.test/", 15, []),
        ("//x.m.bad.test/Ads/1", 15, ["ads", "spam"]),
        ("m.bad.test/ads", 25, []),
        ("m.bad.test/Adsense", 25, []),
        (f"http://{'a.' * 5000}m.bad.test/Ads{'/deep' * 20_000}", 99, ["ads"]),
        ("http://bad.test", None, []),
        (None, 15, []),
        ("", 15, []),
        (":// ?", 15, []),
    ]
    rows = [(i, url, fetched_at) for i, (url, fetched_at, _) in enumerate(cases)] + [
        (None, "bad.test", 15)
    ] * 2
    captures_df = support.with_conflicting_columns(
        make_captures_df(spark, *rows), "blocked"
    )
    result_rows = support.collect_sorted(
        match_captures_to_lists(captures_df, make_intervals_df(spark, *changes)),
        "page_id",
    )
    expected = [list_names for _, _, list_names in cases] + [["spam"]] * 2
    assert [
        [entry["list_name"] for entry in row["entries"]] for row in result_rows
    ] == expected
    assert [row["blocked"] for row in result_rows] == list(map(bool, expected))
    support.assert_conflicting_columns_preserved(result_rows)


@pytest.mark.parametrize("large", [False, True])
def test_point_in_time_join_matches_history_replay(spark, request, large):
    if large:
        request.getfixturevalue("at_scale")
    rng = random.Random(1)
    hosts = ["hot.test"] * 5 + [f"site{i}.test" for i in range(8)]
    changes = [
        (rng.choice("ab"), rng.choice(hosts), rng.randrange(50), rng.random() < 0.5)
        for _ in range(120)
    ]
    captures = [(i, rng.choice(hosts), rng.randrange(60)) for i in range(400)]

    def is_listed(list_name: str, host: str, as_of: int) -> bool:
        history = [
            change[2:]
            for change in changes
            if change[:2] == (list_name, host) and change[2] <= as_of
        ]
        return bool(history) and max(history)[1]

    result_df = match_captures_to_lists(
        make_captures_df(spark, *captures), make_intervals_df(spark, *changes)
    )
    rows = support.collect_sorted(result_df, "page_id")
    actual = [[entry["list_name"] for entry in row["entries"]] for row in rows]
    assert actual == [
        [name for name in "ab" if is_listed(name, *capture[1:])] for capture in captures
    ]


def test_handles_empty_captures_or_lists(spark):
    assert (
        match_captures_to_lists(
            make_captures_df(spark), make_intervals_df(spark, ("a", "a.test", 1, True))
        ).count()
        == 0
    )
    (row,) = match_captures_to_lists(
        make_captures_df(spark, (1, "a.test/x", 5)), make_intervals_df(spark)
    ).collect()
    assert (row.entries, row.blocked) == ([], False)
