from tableworks.__main__ import available, main
from tableworks.session import cluster_settings


def test_lists_jobs():
    jobs = available()
    assert "gradebook.student_totals_report" in jobs and "jobs.crew_roster_latest" in jobs


def test_runs_a_job(spark, small_dir, tmp_path):
    assert main(["gradebook.student_totals_report", small_dir, str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


def test_cluster_settings_scale_with_slots():
    conf = cluster_settings(1000, 8)
    assert conf["spark.sql.shuffle.partitions"] == "24000" and conf["spark.sql.adaptive.enabled"] == "true"
