"""The command-line runner lists the jobs and runs one over a folder."""

from __future__ import annotations

from reelmart.__main__ import main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    for name in ("build_warehouse", "top_rated_titles", "import_dataset", "stream_dump_import",
                 "significance_report", "season_gaps"):
        assert name in names
    assert "warehouse" not in names


def test_runs_a_job_into_a_new_folder(spark, small_folder, scratch):
    out = f"{scratch}/rollup"
    assert main(["title_type_rollup", small_folder, "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and sum(r.number_of_titles for r in rows if r.broad_type is None) > 0
