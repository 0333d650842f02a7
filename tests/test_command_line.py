"""The command line runs jobs by name."""

from __future__ import annotations

from rivulet.__main__ import main
from rivulet.plans.catalog import JOBS
from rivulet.plans.word_jobs import word_count
from tests.conftest import rows_of, table_set


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(JOBS)


def test_run_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "counts")
    folder = table_set("sf0.001")
    assert main(["run", "word_count", folder, "--out", out]) == 0
    assert rows_of(spark.read.parquet(out)) == rows_of(word_count(spark, folder))
