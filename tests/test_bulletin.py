import datetime
from collections import defaultdict

import pytest

from mothcast import schemas
from mothcast.operators.bulletin import latest_risk, week_catches
from mothcast.plans import jobs
from mothcast.sources.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_bulletin_matches_plain_python(spark, sf):
    t = Tables(spark, data_dir(sf))
    scores, weeks = defaultdict(dict), defaultdict(lambda: defaultdict(int))
    for p in t.predictions.collect():
        scores[p.municipality_id][p.day] = p
    place = {r.trap_id: r.municipality_id for r in t.traps.collect()}
    latest = {i: max(days) for i, days in scores.items()}
    for c in t.captures.collect():
        where = place.get(c.trap_id)
        if where in latest and 0 <= (latest[where] - c.day).days < 7:
            weeks[where][c.trap_id] += c.moths or 0
    outlook = {r.municipality_id: (r.next_generation, r.expected_day) for r in jobs.next_generation_forecast(spark, data_dir(sf)).collect()}
    expected = {}
    for m in t.municipalities.collect():
        i = m.municipality_id
        if i in scores:
            since = None
            for day in sorted(scores[i], reverse=True):
                if scores[i][day].risk != 1:
                    break
                since = day
            last = scores[i][latest[i]]
            expected[i] = (m.name, last.day, last.probability, last.risk, since, max(weeks[i].values(), default=None), *outlook.get(i, (None, None)))
    rows = jobs.grower_bulletin(spark, data_dir(sf)).collect()
    assert {r.municipality_id: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected) > 0


def test_bulletin_of_empty_tables(spark):
    scores = latest_risk(spark.createDataFrame([], schemas.PREDICTIONS))
    captures = spark.createDataFrame([(1, 1, datetime.date(2024, 5, 1), 3)], schemas.CAPTURES)
    traps = spark.createDataFrame([(1, "trap", 1)], schemas.TRAPS)
    assert scores.count() == 0 and week_catches(scores, captures, traps).count() == 0
