import pytest
from fleetlake.cli import main
from fleetlake.functions.times import HOUR
from fleetlake.plans.directory import all_jobs

AS_OF_ARGS = ("--as-of", "2025-03-11T12:00:30")


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr("fleetlake.cli.build_session", lambda: spark)

    def invoke_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return invoke_cli


def test_cli_lists_jobs_and_writes_job_output(run, spark, awkward_export, tmp_path):
    assert [line.split()[0] for line in run("jobs").splitlines()] == list(all_jobs())
    run("job", awkward_export, "refresh_policy_check", "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5
    assert "|0 " in run(
        "job", awkward_export, "readings_last_5m", "--as-of", "2030-01-01"
    )
    with pytest.raises(SystemExit, match="no use for root"):
        run("job", awkward_export, "readings_last_5m", "--root", tmp_path)
