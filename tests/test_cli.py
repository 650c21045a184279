"""The command-line runner lists its jobs and runs one."""

from __future__ import annotations

from tessera.__main__ import JOBS, main


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == sorted(JOBS) and len(printed) == len(set(printed)) >= 80


def test_runs_a_job_into_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "top_users")
    assert main(["reviews_top_users", f"{data_root}/sf0.001", "--out", out]) == 0
    assert [r["rank"] for r in spark.read.parquet(out).orderBy("rank").collect()] == [1, 2, 3, 4, 5]
