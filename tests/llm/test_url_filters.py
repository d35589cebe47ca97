"""The filter lists and URLs in these tests are synthetic."""

import random
from datetime import datetime, timedelta
from itertools import product

from tests.helpers import assert_same_rows, write_parquet
from worthline.llm import queries
from worthline.llm.url_filters import apply_url_rules, build_validity_intervals
from worthline.sources.tables import create_small_dataframe

ENTRIES_SCHEMA = "list_name string, verdict string, pattern string, action string, effective_at timestamp_ntz"
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"
HOSTS = ["a.test", "www.a.test", "x.www.a.test", "ba.test", "b.test"]
PATHS = ["", "/p", "/pq", "/p/q", "/p/q/r"]


def day(number):
    return datetime(2024, 3, 1, 2, 30) + timedelta(days=number)


def run_url_filter(spark, captures, entries):
    tables = create_small_dataframe(
        spark, captures, CAPTURES_SCHEMA
    ), create_small_dataframe(spark, entries, ENTRIES_SCHEMA)
    return apply_url_rules(*tables)


def reference_verdict(entries, host, path, fetched_at):
    """Replay the change log and return (blocked, match count, deciding list, deciding pattern)."""
    rule_states = {}
    for list_name, verdict, pattern, action, effective_at in sorted(
        entries, key=lambda e: (e[4], e[3])
    ):
        if effective_at <= fetched_at:
            rule_states[list_name, verdict, pattern] = action == "add"
    matches = []
    for (list_name, verdict, pattern), is_active in rule_states.items():
        domain, slash, path_prefix = pattern.partition("/")
        matches_url = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{path_prefix}/"
        )
        if is_active and matches_url:
            matches.append(
                (
                    -len(domain),
                    -len(path_prefix),
                    verdict == "allow",
                    list_name,
                    pattern,
                )
            )
    *_, is_allowed, list_name, pattern = min(matches, default=(True, None, None))
    return not is_allowed, len(matches), list_name, pattern


def test_report_verdicts_match_change_log_replay(spark, either_join, tmp_path):
    rng = random.Random(0)
    choices = (
        ["x", "y"],
        ["block", "allow"],
        [h + p for h in HOSTS[:4] for p in PATHS[:4]],
    )
    entries = [
        (
            *map(rng.choice, choices),
            rng.choice(["add", "remove"]),
            day(rng.randrange(12)),
        )
        for _ in range(200)
    ]
    cases = list(product(HOSTS, PATHS, map(day, range(-1, 13)))) * 2
    captures = [
        (n, f"https://{host}{path}?q=/p", fetched_at)
        for n, (host, path, fetched_at) in enumerate(cases)
    ]
    write_parquet(tmp_path / "captures.parquet", captures, CAPTURES_SCHEMA)
    write_parquet(tmp_path / "url_lists.parquet", entries, ENTRIES_SCHEMA)
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert [row[3:7] for row in sorted(verdicts_df.collect())] == [
        reference_verdict(entries, *c) for c in cases
    ]


def test_builds_half_open_intervals_from_change_log(spark):
    change_log = [
        ("remove", 0),
        ("add", 1),
        ("add", 1),
        ("add", 2),
        ("remove", 3),
        ("add", 4),
    ]
    change_log += [("remove", 4), ("add", 5), ("renew", 6), (None, 7)]
    entries = [
        (None, "block", "HTTP://*.A.test./p/", action, day(n))
        for action, n in change_log
    ]
    entries += [
        ("x", "block", None, "add", day(0)),
        ("x", "block", "b.test", "add", None),
    ]
    assert_same_rows(
        build_validity_intervals(
            create_small_dataframe(spark, entries, ENTRIES_SCHEMA)
        ).collect(),
        [
            (None, "block", "a.test/p", *interval)
            for interval in [(day(1), day(3)), (day(5), None)]
        ],
    )


def test_normalizes_hosts_and_allows_malformed_captures(spark):
    blocked_urls = [
        "HTTP://me:pw@WWW.A.TEST.:8080/x#y",
        "a.test",
        "//a.test?x",
        "http://[::1]:80/",
    ]
    allowed_urls = [
        "http://a.test@b.test/",
        "http://b.test/a.test",
        "not a url",
        "://",
        "",
        None,
    ]
    captures = [
        (n, url, day(1)) for n, url in enumerate(blocked_urls + allowed_urls)
    ] + [(99, "a.test", None)]
    entries = [
        ("x", "block", pattern, "add", day(0)) for pattern in ("a.test", "[::1]")
    ]
    verdicts_df = run_url_filter(spark, captures, entries)
    assert [row.blocked for row in sorted(verdicts_df.collect())] == [True] * 4 + [
        False
    ] * 7
    no_rules_df = apply_url_rules(
        verdicts_df, create_small_dataframe(spark, [], ENTRIES_SCHEMA)
    )
    assert no_rules_df.columns == verdicts_df.columns and not any(
        row.blocked for row in no_rules_df.collect()
    )
