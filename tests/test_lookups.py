import datetime
from collections import defaultdict
from fractions import Fraction

from mothcast import schemas
from mothcast.operators.reports import capture_typing_slips
from mothcast.plans import jobs
from mothcast.sources.tables import read_table
from tests.conftest import data_dir


def slips(rows):
    counts = defaultdict(lambda: defaultdict(list))
    for _, trap, day, moths in rows:
        if day is not None and moths is not None:
            counts[trap][day].append(moths)
    found = {}
    for capture, trap, day, moths in rows:
        if day is None or moths is None or moths < 10:
            continue
        days = sorted(counts[trap])
        at = days.index(day)
        near = [m for d in days[max(0, at - 2):at] + days[at + 1:at + 3] for m in counts[trap][d]]
        if near:
            usual = Fraction(sum(near), len(near))
            if 5 * max(usual, 1) <= moths <= 20 * max(usual, 1):
                found[capture] = float(usual)
    return found


def test_typing_slips_match_brute_force(spark):
    day = lambda n: datetime.date(2024, 6, n)
    example = [(i, 1, day(i + 1), m) for i, m in enumerate([1, 2, 1, 14, 0, 1, 2])]
    odd = [(20, 2, day(1), 50), (21, 3, day(1), 50), (22, 3, day(1), 5), (23, 3, day(2), None), (24, 3, day(3), 5), (25, 3, day(1), 50)]
    found = capture_typing_slips(spark.createDataFrame(example + odd, schemas.CAPTURES)).collect()
    assert {r.capture_id: r.usual for r in found} == {3: 1.0, 21: 5.0, 25: 5.0}
    stored = read_table(spark, data_dir("sf0.01"), "captures")
    expected = slips([tuple(r) for r in stored.select("capture_id", "trap_id", "day", "moths").collect()])
    assert {r.capture_id: r.usual for r in capture_typing_slips(stored).collect()} == expected and expected


def test_station_lookup(spark):
    folder = data_dir("sf0.001")
    stations = {r.station_id: r for r in read_table(spark, folder, "stations").collect()}
    first = min(stations)
    asked = spark.createDataFrame([(first,), (first,), (-5,), (None,)], "station_id long")
    assert jobs.station_lookup(spark, folder, asked).collect() == [stations[first]]
    landed = {r.station_id for r in read_table(spark, folder, "station_payloads").collect()}
    assert {r.station_id for r in jobs.station_lookup(spark, folder).collect()} == landed & set(stations)
