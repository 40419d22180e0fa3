import datetime as dt
import random

from mothcast.llm.url_filter import filter_urls

DAY = dt.date(2023, 5, 10)


def test_entries_of_the_day_of_the_fetch_decide(spark):
    day = lambda n: DAY + dt.timedelta(n)
    entries = [("spam", "Bad.example", "add", day(0)), ("spam", "bad.example", "remove", day(5)), ("spam", "bad.example", "add", day(9)),
               ("adult", "x.bad.example", "add", day(2)), ("adult", "same.example", "add", day(0)), ("adult", "same.example", "remove", day(0)),
               ("spam", None, "add", day(0)), ("spam", "late.example", "add", None)]
    captures = [(1, "http://bad.example/a", day(-1)), (2, "https://u:p@www.BAD.example:80?q", day(0)), (3, "http://x.bad.example", day(4)),
                (4, "http://x.bad.example/", day(5)), (5, "http://bad.example/", day(5)), (6, "http://bad.example./", day(30)),
                (7, "http://notbad.example/", day(1)), (8, "http://same.example/", day(1)), (9, None, day(1)), (10, "bad.example", day(1)),
                (11, "http://bad.example/", None), (2, "https://u:p@www.BAD.example:80?q", day(0)), (None, "http://late.example", day(1))]
    table = spark.createDataFrame([(*c, "z") for c in captures], "page_id long, url string, fetched_on date, domain string")
    lists = spark.createDataFrame(entries, "list string, domain string, action string, dated date")
    rows = filter_urls(table, lists).collect()
    assert len(rows) == len(captures)
    found = {r.page_id: (r.domain, r.lists) for r in rows if r.blocked}
    assert found == {2: ("bad.example", ["spam"]), 3: ("x.bad.example", ["adult", "spam"]), 4: ("x.bad.example", ["adult"]), 6: ("bad.example", ["spam"])}
    assert filter_urls(table.where("false"), lists).count() == 0
    assert filter_urls(table, lists.where("false")).where("blocked").count() == 0


def test_verdicts_match_a_replay_of_the_lists(spark):
    """Random changes on few domains and days, so that entries begin, end and overlap on the days of fetches."""
    draw = random.Random(3)
    hosts = ["a.x", "b.a.x", "c.b.a.x", "x", "ba.x", "b.y"]
    entries = [(draw.choice("pq"), draw.choice(hosts), draw.choice(["add", "remove"]), DAY + dt.timedelta(draw.randrange(12))) for _ in range(60)]
    captures = [(i, f"https://{draw.choice(hosts)}/{i}", DAY + dt.timedelta(draw.randrange(-1, 14))) for i in range(200)]
    rows = filter_urls(spark.createDataFrame(captures, "page_id long, url string, fetched_on date"),
                       spark.createDataFrame(entries, "list string, domain string, action string, dated date")).collect()
    found = {r.page_id: (r.domain, r.lists) for r in rows}
    assert len(found) == len(rows) == len(captures)
    for page, url, day in captures:
        active = set()
        for name, domain, action, dated in sorted(entries, key=lambda e: (e[3], e[2])):  # of one day, removals come last
            if dated <= day:
                (active.add if action == "add" else active.discard)((name, domain))
        host = url.split("/")[2]
        covering = [(name, domain) for name, domain in active if f".{host}".endswith(f".{domain}")]
        assert found[page] == (max((d for _, d in covering), key=len, default=None), sorted({name for name, _ in covering}))
    assert 20 < sum(r.blocked for r in rows) < 180
