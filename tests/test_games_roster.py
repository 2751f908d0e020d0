from tableworks.plans import games, roster
from tests.conftest import assert_matches_sql


def test_games_queries_match_sql(spark, mid_dir, odd_dir):
    for data in (mid_dir, odd_dir):
        assert_matches_sql(games.string_concat(spark, data), games.STRING_CONCAT_SQL, data)
        assert_matches_sql(games.team_wins_by_season(spark, data), games.TEAM_WINS_BY_SEASON_SQL, data)
        assert_matches_sql(games.duplicate_row_count(spark, data), games.DUPLICATE_ROW_COUNT_SQL, data)
        assert_matches_sql(games.season_points_report(spark, data), games.SEASON_POINTS_SQL, data)


def test_game_total_points_round_trips_csv(spark, mid_dir, tmp_path):
    out = games.game_total_points(spark, mid_dir, str(tmp_path / "typed"))
    assert_matches_sql(out, games.GAME_TOTAL_POINTS_SQL, mid_dir)
    with open(next((tmp_path / "typed").glob("part-*.csv"))) as fh:
        assert fh.readline().strip() == "season,w_team_id,l_team_id,w_score_int,l_score_int,total_points"


def test_score_text_edge_rows(spark):
    df = spark.createDataFrame([("2001", "1", "2", " 77", "60"), ("2001", "1", "2", "", "60"),
                                ("2001", "1", "2", None, "60"), ("2001", "1", "2", "NA", "1")],
                               "season string, w_team_id string, l_team_id string, w_score string, l_score string")
    assert [r.score_text for r in games.score_text(df).collect()] == [" 7760", "60", None, "NA1"]
    typed = games.typed_games(df).collect()
    assert [r.w_score_int for r in typed] == [77, None, None, None]
    assert [r.total_points for r in typed] == [137, None, None, None]


def test_duplicates_null_equals_null(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a")], "a int, b string")
    from tableworks.operators.profile import duplicate_count
    assert duplicate_count(df).first()[0] == 2


def test_duplicates_are_counted_in_parts_of_limited_size(spark):
    from tableworks.operators.profile import duplicate_count
    rows = [(i % 700, None if i % 2 else "a") for i in range(1000)] + [(-1, "often")] * 400
    df = spark.createDataFrame(rows, "a int, b string").repartition(3)
    assert duplicate_count(df, rows_per_part=100).first()[0] == len(rows) - len(set(rows))


def test_roster_queries_match_sql(spark, mid_dir, odd_dir):
    for data in (mid_dir, odd_dir):
        assert_matches_sql(roster.major_categories(spark, data), roster.DISTINCT_VALUES_SQL, data)
        assert_matches_sql(roster.major_non_null_counts(spark, data), roster.GROUP_NON_NULL_COUNTS_SQL, data)


def test_integer_text_rules(spark):
    from tableworks.functions.scalars import text_to_int
    vals = [" 77", "77.0", "7e1", "+5", "\t77\n", "NA", "", None, "1 2", "-0", "99999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    assert [r[0] for r in df.select(text_to_int("t")).collect()] == [77, None, None, 5, 77, None, None, None, None, 0, None]
