"""Reports derived from merged tables, against plain versions of what they compute."""

from collections import defaultdict

import numpy as np
import pytest

from tableworks.plans import games, gradebook, metro, prices


@pytest.fixture(params=["mid_dir", "odd_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def _month(day):
    return 12 * day.year + day.month


def test_price_history_follows_every_fetch(spark, data):
    fetched = defaultdict(dict)
    for r in sorted(prices._records(spark, data).collect(), key=lambda r: (r.fetched_at, r.response_id, r.position)):
        fetched[r.period, r.stateid, r.sectorid][r.fetched_at] = r.price
    want = []
    for key, by_time in fetched.items():
        versions = [(t, p) for (t, p), before in zip(by_time.items(), [("first", "none"), *by_time.items()]) if p != before[1]]
        want += [(*key, p, t, after) for (t, p), after in zip(versions, [*(t for t, _ in versions[1:]), None])]
    found = prices.monthly_price_history(spark, data)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))
    current = {(r.period, r.stateid, r.sectorid): r.price for r in prices.monthly_prices_upsert(spark, data).collect()}
    assert current == {(r.period, r.stateid, r.sectorid): r.price for r in found.filter("valid_to IS NULL").collect()}


def test_price_gaps_cover_all_missing_months(spark, data):
    rows = prices.monthly_prices_upsert(spark, data).collect()
    months = [_month(r.period) for r in rows]
    priced = defaultdict(set)
    for r in rows:
        priced[r.stateid, r.sectorid] |= {_month(r.period)} if r.price is not None else set()
    missing = {(*pair, n) for pair, own in priced.items() for n in range(min(months), max(months) + 1) if n not in own}
    found = prices.price_gaps(spark, data).collect()
    listed = [(r.stateid, r.sectorid, n) for r in found for n in range(_month(r.first_month), _month(r.last_month) + 1)]
    assert set(listed) == missing and len(listed) == len(missing) == sum(r.months for r in found)
    assert all((r.stateid, r.sectorid, _month(r.last_month) + 1) not in missing for r in found)


def test_yearly_growth_counts_calendar_months(spark, data):
    counts = {(r.region_id, _month(r.month)): r.sales_count for r in metro.metro_counts_upsert(spark, data).collect()}

    def total(region, month):
        year = [counts.get((region, n)) for n in range(month - 11, month + 1)]
        return None if None in year else sum(year)

    found = metro.metro_yearly_growth(spark, data).collect()
    assert len(found) == len(counts)
    for r in found:
        now, before = total(r.region_id, _month(r.month)), total(r.region_id, _month(r.month) - 12)
        assert r.year_total == now
        assert r.growth == (now / before if now is not None and before else None)


def test_gradebook_faults_and_clean_rows(spark, data):
    items = {r.item: r.total_points for r in spark.read.parquet(f"{data}/grade_items.parquet").collect()}
    known = {r.student_id for r in spark.read.parquet(f"{data}/roster.parquet").collect()}
    grades = {r.student_id: r.asDict() for r in spark.read.parquet(f"{data}/grades.parquet").collect()}
    want = {(s, None, None, "unknown student") for s in grades if s not in known}
    for student, row in grades.items():
        for item, value in row.items():
            if item in items and value is not None:
                if isinstance(value, str) and value not in ("P", "F"):
                    want.add((student, item, value, "unknown mark"))
                elif isinstance(value, int) and not 0 <= value <= items[item]:
                    want.add((student, item, str(value), "out of range"))
    found = [tuple(r) for r in gradebook.gradebook_violations(spark, data).collect()]
    assert set(found) == want and len(found) == len(want)
    clean = [r.student_id for r in spark.read.table("bronze.gradebook_clean").collect()]
    assert sorted(clean) == sorted(set(grades) - {fault[0] for fault in want})


def test_team_ratings_solve_their_equations(spark, data):
    rows = spark.read.parquet(f"{data}/games.parquet").select("season", "w_team_id", "l_team_id").collect()
    found = games.season_team_ratings(spark, data).collect()
    rating = {(r.season, r.team_id): r.rating for r in found}
    opponents, balance = defaultdict(float), defaultdict(int)
    for season, winner, loser in rows:
        if winner != loser and None not in (winner, loser):
            opponents[int(season), winner] += rating[int(season), loser]
            opponents[int(season), loser] += rating[int(season), winner]
            balance[int(season), winner] += 1
            balance[int(season), loser] -= 1
    assert len(found) == len(opponents)
    for r in found:
        key = r.season, r.team_id
        assert 2 * r.wins - r.games == balance[key]
        assert (2 + r.games) * r.rating == pytest.approx(1 + balance[key] / 2 + opponents[key])
    assert np.mean([r.rating for r in found if r.season == found[0].season]) == pytest.approx(0.5)
