"""Captures are filtered by the URL rules in effect at fetch time. All hosts are fictitious."""

import random
from datetime import timedelta

from loadloom.llm.url_filter import ACTIONS, filter_captures, build_validity_intervals
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_tuples, utc

ENTRIES_SCHEMA = "pattern string, action string, category string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def day(offset):
    return None if offset is None else utc("2024-01-01 00:00") + timedelta(days=offset)


def entries(spark, rows):
    return make_df(
        spark, ENTRIES_SCHEMA, [(*row[:3], day(row[3]), day(row[4])) for row in rows]
    )


def test_entries_are_valid_until_expired_or_superseded(spark):
    history = [
        ("a.example", "block", "old", None, None),
        ("https://A.example/", "remove", None, 5, None),
        ("a.example", "allow", "tie", 8, None),
        ("a.example", "block", "tie", 8, 20),
        ("a.example", "block", "tie", 8, 20),
        ("b.example/x/", "block", "stillborn", 3, 3),
        (None, "block", "no host", 1, None),
        ("c.example", None, "no action", 1, None),
    ]
    assert collect_tuples(build_validity_intervals(entries(spark, history))) == [
        ("a.example", "block", "old", None, day(5)),
        ("a.example", "block", "tie", day(8), day(20)),
    ]


def test_verdicts_match_brute_force_lookup(cramped):
    rng = random.Random(4)
    hosts = ["hot.example", "www.hot.example", "shot.example"]
    paths = ["", "/a", "/a/b", "/ab"]
    entry_keys = {
        (rng.choice(hosts), rng.choice(paths), rng.randrange(40)) for _ in range(90)
    }
    history = [
        (
            host,
            path,
            rng.choice(ACTIONS),
            rng.choice("xy"),
            listed_at,
            rng.choice([None, listed_at + 3]),
        )
        for host, path, listed_at in sorted(entry_keys)
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(45)) for _ in range(600)
    ]

    def get_verdict(host, path, fetched_at):
        latest = {
            (h, p, c): (action, start, end)
            for h, p, action, c, start, end in history
            if start <= fetched_at
        }
        active = [
            (len(h), len(p), start, action)
            for (h, p, _), (action, start, end) in latest.items()
            if f".{host}".endswith(f".{h}") and f"{path}/".startswith(f"{p}/")
            if action != "remove" and (end is None or fetched_at < end)
        ]
        return max(active)[-1] if active else "unlisted"

    entries_df = entries(
        cramped, [(host + path, *rest) for host, path, *rest in history]
    )
    captures = [
        (n, f"http://{h}{p}", day(fetched_at))
        for n, (h, p, fetched_at) in enumerate(fetches)
    ]
    result_df = filter_captures(make_df(cramped, CAPTURES_SCHEMA, captures), entries_df)
    assert collect_tuples(result_df, "page_id", "verdict") == [
        (n, get_verdict(*fetch)) for n, fetch in enumerate(fetches)
    ]


def test_classifies_edge_case_urls_and_nulls(spark):
    cases = [
        ("HTTPS://user:pw@WWW.Bad.Example.:8080/x?y#z", 1, "block"),
        ("bad.example", 1, "block"),
        ("http://bad.example@good.example/bad.example", 1, "unlisted"),
        ("http://good.example//%70rivate/" + "deep/" * 20_000, 1, "block"),
        ("http://good.example/Private/%zz", 1, "unlisted"),
        ("http://10.0.0.1/", 1, "block"),
        ("http://110.0.0.1/", 1, "unlisted"),
        ("http://bad.example/", None, "undated"),
        ("", 1, "unreadable"),
        (None, 1, "unreadable"),
    ]
    patterns = ["bad.example", "good.example/private", "10.0.0.1", "0.1"]
    entries_df = entries(
        spark, [(pattern, "block", "c", None, None) for pattern in patterns]
    )
    rows = [
        (n, url, day(fetched_at)) for n, (url, fetched_at, _) in enumerate(cases)
    ] * 2
    captures_df = with_conflicting_columns(
        make_df(spark, CAPTURES_SCHEMA, rows), "verdict", "at"
    )
    actual = collect_tuples(
        filter_captures(captures_df, entries_df), "page_id", "verdict", "is_kept", "at"
    )
    expected = [
        (n, verdict, verdict == "unlisted", "extra")
        for n, (_, _, verdict) in enumerate(cases)
    ]
    assert actual == sorted(expected * 2)


def test_url_normalization_prevents_blocklist_bypass(spark):
    blocked_urls = [
        "good.example/x/../private",
        "good.example/./private",
        "good.example/../../private",
        "good.example/x/%2e%2E/private",
        "good.example/%70rivate/%zz",
        "good.example/%70rivate/%ff%",
        "good.example\\pri\tvate",
        "bad.example/de/../x",
        "bad.example\\@good.example",
        "b%61d.example",
    ]
    cases = dict.fromkeys(blocked_urls, "block")
    cases |= {
        "bad.example/x/../de/y": "allow",
        "good.example/private/../..x": "unlisted",
    }
    actions = {
        "good.example/private": "block",
        "bad.example": "block",
        "bad.example/de": "allow",
    }
    entries_df = entries(
        spark, [(*entry, "c", None, None) for entry in actions.items()]
    )
    captures_df = make_df(
        spark, CAPTURES_SCHEMA, [(0, f"http://{url}", day(1)) for url in cases]
    )
    actual = collect_tuples(filter_captures(captures_df, entries_df), "url", "verdict")
    assert {url.removeprefix("http://"): verdict for url, verdict in actual} == cases


def test_open_ended_block_persists_after_block_in_another_category_expires(spark):
    history = [
        ("a.example", "block", "malware", 0, None),
        ("a.example", "block", "phishing", 10, 17),
        ("a.example", "remove", "phishing", 25, None),
        ("a.example", "remove", None, 40, None),
    ]
    captures_df = make_df(
        spark, CAPTURES_SCHEMA, [(n, "a.example", day(n)) for n in (5, 10, 17, 30, 40)]
    )
    actual = collect_tuples(
        filter_captures(captures_df, entries(spark, history)), "page_id", "category"
    )
    assert actual == [
        (5, "malware"),
        (10, "phishing"),
        (17, "malware"),
        (30, "malware"),
        (40, None),
    ]


def test_handles_empty_entries_and_captures(spark):
    captures_df = make_df(spark, CAPTURES_SCHEMA, [(1, "http://a.example", day(1))])
    assert collect_tuples(
        filter_captures(captures_df, entries(spark, [])), "verdict"
    ) == [("unlisted",)]
    assert (
        collect_tuples(
            filter_captures(captures_df.limit(0), entries(spark, [])), "verdict"
        )
        == []
    )
