"""Every job that can be expressed in plain SQL matches its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from firmroll.jobs import JOBS
from firmroll.sources.bronze import NoBronzeFile
from tests.compare import STATEMENTS, assert_matches_sql, collect_rows

# Jobs that process hot keys through a separate code path.
SKEW_AWARE_JOBS = (
    "changed_fields",
    "company_rollup",
    "contact_groups",
    "geography_rollup",
    "gold_on_past_day",
    "merge_updates_into_gold",
    "month_end_kpis",
    "repeated_identifiers",
    "run_anomalies",
    "shared_addresses",
    "stage_resource_trends",
    "status_history",
    "status_transitions",
    "stream_deactivation_alerts",
    "stream_run_monitor",
    "stream_state_kpis",
)


@pytest.fixture(scope="module", params=["small_tables", "odd_tables", "empty_tables"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, tables_dir):
    """Return a completed future per selected job. The jobs are small, so they run concurrently."""

    def run_job(job):
        return collect_rows(JOBS[job](spark, tables_dir))

    test_items = (
        item for item in request.session.items if "outcomes" in item.fixturenames
    )
    jobs = {item.callspec.params["job"] for item in test_items}
    with ThreadPoolExecutor(5) as pool:
        return {job: pool.submit(run_job, job) for job in sorted(jobs, reverse=True)}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(outcomes, tables_dir, empty_tables, job):
    if (job, tables_dir) == ("ingest_raw_layer", empty_tables):
        assert isinstance(outcomes[job].exception(), NoBronzeFile)
    else:
        assert_matches_sql(outcomes[job].result(), job, tables_dir)
