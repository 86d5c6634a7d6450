"""URL lists as of the time of each capture, on made-up captures and changes."""

from datetime import datetime

from alertlake.llm.url_lists import listed_captures

DAY = lambda month, day=1: datetime(2025, month, day)


def test_captures_meet_the_entries_valid_when_fetched(spark):
    changes = spark.createDataFrame(
        [("Example.com", "spam", DAY(2), True), ("example.com", "spam", DAY(4), False), ("example.com", "spam", DAY(9), True),
         ("site.org/bad/", "adult", DAY(1), True), ("site.org/bad", "malware", DAY(6), True), ("late.net", "spam", DAY(12), True),
         (None, "spam", DAY(1), True), ("never.org", "spam", None, True)],
        "entry string, category string, changed_at timestamp, listed boolean",
    )
    cases = [
        ("http://example.com/", DAY(1, 31), []), ("http://example.com/", DAY(2), ["spam"]), ("https://a.b.EXAMPLE.com:80/x?q", DAY(3), ["spam"]),
        ("http://example.com/", DAY(4), []), ("http://example.com", DAY(11), ["spam"]), ("http://notexample.com/", DAY(3), []),
        ("http://site.org/bad/page", DAY(3), ["adult"]), ("http://site.org/bad", DAY(7), ["adult", "malware"]), ("http://site.org/badge", DAY(7), []),
        ("http://late.net/", DAY(11), []), (None, DAY(3), []), ("", DAY(3), []), ("http://example.com/", None, []), ("http://never.org/", DAY(3), []),
    ]
    captures = spark.createDataFrame([(i, u, t) for i, (u, t, _) in enumerate(cases)], "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: r for r in listed_captures(captures, changes).collect()}
    assert {i: r.categories for i, r in got.items()} == {i: c for i, (_, _, c) in enumerate(cases)}
    assert all(r.blocked == bool(r.categories) for r in got.values())
    assert listed_captures(captures.where("false"), changes).count() == 0
    assert listed_captures(captures, changes.where("false")).where("blocked").count() == 0


def test_repeated_captures_all_come_back(spark):
    changes = spark.createDataFrame([("example.com", "spam", DAY(2), True)], "entry string, category string, changed_at timestamp, listed boolean")
    rows = [(1, "http://example.com/a", DAY(3))] * 3 + [(1, "http://example.com/a", DAY(1))] + [(None, None, None)] * 2
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp")
    got = [(r.page_id, r.url, r.fetched_at, r.blocked) for r in listed_captures(captures, changes).collect()]
    assert sorted(got, key=str) == sorted([(*r, r[2] == DAY(3)) for r in rows], key=str)
