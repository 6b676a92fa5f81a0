"""Compare each job's output with its reference SQL query."""

import pytest

from fleetlake.plans.directory import all_jobs
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)
from tests.side_by_side import start_cases

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
EXPORT_FIXTURES = ("small_export", "awkward_export", "empty_export")


@pytest.fixture(scope="module")
def results(request, spark):
    export_dirs = {
        export: request.getfixturevalue(export) for export in EXPORT_FIXTURES
    }

    def run_job(session, name, export):
        result_df = JOBS[name](session, export_dirs[export])
        return get_physical_plan(result_df), result_df.toArrow()

    yield from start_cases(request, spark, run_job)


@pytest.mark.parametrize("export", EXPORT_FIXTURES)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, results, name, export):
    plan, actual = results[request.node].result()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    assert_same_rows(
        actual, run_sql(get_reference_sql(JOBS[name]), request.getfixturevalue(export))
    )


@pytest.mark.parametrize(
    "name", sorted(set(JOBS) - {*JOBS_WITH_SQL, "stored_table_health"})
)
def test_job_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_export, name
):
    assert JOBS[name](spark, empty_export).collect() == []
