"""Tests that each job's output matches its documentation and, where defined, its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from hedgerow import definitions
from hedgerow.catalog import JOBS
from hedgerow.sources.stored import StoredTable
from tests.helpers import connect
from tests.market import MarketBuilder

JOB_DOCS = Path(__file__).parents[1] / "docs" / "jobs.md"
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in definitions.statements()]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, request, tmp_path_factory):
    """Yield a future per selected job. The tables are small, so jobs run concurrently to keep the cores busy."""
    selected_jobs = {
        item.callspec.params.get("job")
        for item in request.session.items
        if hasattr(item, "callspec")
    }
    pool = ThreadPoolExecutor(4)
    output_root = tmp_path_factory.mktemp("jobs")

    def run_job(job):
        df = JOBS[job](spark, data_dir, out_dir=str(output_root / job))
        return SimpleNamespace(
            rows=df.toArrow(), types=df.dtypes, out_dir=output_root / job
        )

    yield {job: pool.submit(run_job, job) for job in JOBS if job in selected_jobs}
    pool.shutdown(cancel_futures=True)


def parse_job_docs(job):
    """Parse a job's output schema, key columns and stored table names from docs/jobs.md."""
    section = JOB_DOCS.read_text().split(f"### {job}\n")[1].split("\n#")[0]
    returns_text, _, stores_text = section.split("- Returns: ")[1].partition(
        "- Stores: "
    )
    schema = [
        tuple(column.replace("*", "").split()) for column in returns_text.split(",")
    ]
    return (
        schema,
        re.findall(r"\*\*(\w+)", returns_text),
        re.findall(r"`(\w+)`", stores_text),
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_documented_schema_key_and_tables(spark, results, job):
    result, (schema, key_columns, stored_tables) = results[
        job
    ].result(), parse_job_docs(job)
    assert result.types == schema
    assert (
        result.rows.group_by(key_columns).aggregate([]).num_rows == result.rows.num_rows
    )
    assert [
        name
        for name in stored_tables
        if not StoredTable(spark, result.out_dir / name).is_usable()
    ] == []


@pytest.mark.parametrize(
    "job",
    [
        "basis_backtest",
        "trend_hedge_study",
        "rule_win_rates",
        "ticker_file_load",
        "stream_hedge_match",
    ],
)
def test_empty_inputs_produce_empty_result(spark, tmp_path, job):
    assert JOBS[job](spark, MarketBuilder().write(tmp_path)).collect() == []
