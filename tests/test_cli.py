"""The command-line runner lists jobs and stores a job's result."""

from starloom.__main__ import available_jobs, main


def test_lists_jobs_of_every_module():
    jobs = available_jobs()
    assert "music.plays_by_song_level" in jobs and "rental.report_staff" in jobs and "usage.dim_states" in jobs


def test_runs_a_job_into_a_new_folder(spark, sf001, tmp_path):
    main(["rental.report_staff", sf001, str(tmp_path / "staff")])
    assert spark.read.parquet(str(tmp_path / "staff")).count() == 4
