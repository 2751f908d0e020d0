"""Keys and dependencies against a search that tries every set of columns."""

from __future__ import annotations

import itertools
import random

import pytest

from tableworks.operators.dependencies import Dealer, keys_and_dependencies, undetermined_by_the_rest
from tableworks.plans import games
from tableworks.session import load_table


def plain_search(rows: list[tuple], names: list[str]) -> set[tuple]:
    rows, places, found = set(rows), range(len(names)), set()
    count = {one: len({tuple(row[i] for i in one) for row in rows}) for size in range(len(names) + 1) for one in itertools.combinations(places, size)}
    joined = lambda one: ",".join(names[i] for i in one)
    smaller = lambda one: (other for size in range(len(one)) for other in itertools.combinations(one, size))
    determines = lambda one, i: count[one] == count[tuple(sorted({*one, i}))]
    for one in count:
        if count[one] == len(rows) and not any(count[other] == len(rows) for other in smaller(one)):
            found.add(("key", joined(one), None))
        found |= {("dependency", joined(one), names[i]) for i in places
                  if i not in one and determines(one, i) and not any(determines(other, i) for other in smaller(one))}
    return found


@pytest.mark.parametrize("seed", range(6))
def test_equals_a_search_over_every_set(spark, seed):
    picks = random.Random(seed)
    rows = []
    for _ in range(picks.choice([5, 40, 300])):
        a, b, c = picks.randrange(8), picks.choice([None, "", "x", "NA"]), picks.randrange(1 + 20 * (seed % 3))
        rows.append((a, b, c, a % 3 if seed % 2 else picks.randrange(3), f"{b}{c}", 1.5))
    names = ["a", "b b", "c", "d", "e", "f"]
    df = spark.createDataFrame(rows + rows[:3], "a int, `b b` string, c long, d int, e string, f double")
    for share in (1, 7):
        found = keys_and_dependencies(df, share).collect()
        assert len(found) == len({tuple(row) for row in found})
        assert {tuple(row) for row in found} == plain_search(rows, names)


def test_columns_that_follow_from_no_others(spark):
    rows = [(i, i % 7, str(i % 5), None) for i in range(300)] + [(3, 3, "3", "x"), (4, 4, "x", None)]
    df = spark.createDataFrame(rows + rows, "a int, b int, c string, d string")
    assert undetermined_by_the_rest(df, rows_per_part=50) == {0b0111: 0b1000, 0b1011: 0b0100, 0b1101: 0, 0b1110: 0b0001}


def test_one_shuffle_of_the_rows_serves_several_sets(spark):
    dealer = Dealer.of(spark.range(400).selectExpr("id % 20 AS a", "id % 19 AS b", "id % 18 AS c", "id % 17 AS d"), rows_per_part=100)
    deals = dealer.deals({0b1110: 0b0001, 0b1011: 0b0100, 0b1101: 0b0010, 0b0111: 0b1000})
    assert [[one for one, _ in deal] for deal in deals] == [[0b1110, 0b1011], [0b1101, 0b0111]]
    for deal in deals:
        plan = dealer.differing(deal)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("REPARTITION_BY_NUM") == 1 and plan.count("Exchange") == 2  # the other one carries what was found


def test_a_table_of_many_parts_with_missing_values_and_repeated_rows(spark):
    picks = random.Random(3)
    rows = [(picks.choice([None, *range(30)]), picks.choice([None, "", "x", "y"]), picks.randrange(25), picks.randrange(9)) for _ in range(500)]
    rows = [(*row, None if row[0] is None else row[0] * 7 + row[2], row[3] % 2) for row in rows] + [(None,) * 6] * 3
    df = spark.createDataFrame(rows + rows[:200], "a int, b string, value int, d int, place int, f int")
    assert {tuple(row) for row in keys_and_dependencies(df, rows_per_part=300).collect()} == plain_search(rows, df.columns)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, None)] * 3])
def test_at_most_one_distinct_row(spark, rows):
    found = keys_and_dependencies(spark.createDataFrame(rows, "a int, b string")).collect()
    assert {tuple(row) for row in found} == {("key", "", None), ("dependency", "", "a"), ("dependency", "", "b")}


def test_too_many_columns_are_refused(spark):
    with pytest.raises(ValueError):
        keys_and_dependencies(spark.range(1).selectExpr(*[f"id AS c{i}" for i in range(17)]))


def test_game_table(spark, small_dir):
    table = load_table(spark, small_dir, "games")
    assert {tuple(row) for row in games.game_table_keys(spark, small_dir).collect()} == plain_search([tuple(row) for row in table.collect()], table.columns)
