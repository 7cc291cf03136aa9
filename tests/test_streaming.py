"""Test that streaming results are independent of batch boundaries, arrival order, and restarts."""

import itertools
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from hedgerow.catalog import STREAMING_JOBS
from hedgerow.sources.stored import StoredTable
from hedgerow.streaming.jobs import stream_trend_positions
from tests.helpers import assert_same_rows, run_reference_query, corrupt_file
from tests.market import MarketBuilder, make_edge_case_market, weekdays


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_handles_out_of_order_batches_restarts_and_crash(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    market = make_edge_case_market()
    original_merge = StoredTable.merge

    def write_batch(batch_id):
        # Splitting by quote ID spreads each day's quotes and their corrections across batches, out of order.
        market.write(
            tmp_path / "data",
            batch_id,
            keep=lambda row: row["quote_id"] % 4 == batch_id,
        )

    def run_job():
        return STREAMING_JOBS[name](
            spark, str(tmp_path / "data"), out_dir=tmp_path / "out"
        )

    def merge_then_crash(*args):
        original_merge(*args)
        raise OSError("stopped before the batch was committed")

    write_batch(2)
    run_job()
    write_batch(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(StoredTable, "merge", merge_then_crash)
        run_job()
    write_batch(3)
    write_batch(1)
    assert_same_rows(run_job(), run_reference_query(awkward_dir, name))
    assert_same_rows(run_job(), run_reference_query(awkward_dir, name))


def test_positions_resume_from_stored_means_across_monthly_batches(
    spark, awkward_dir, tmp_path
):
    market = make_edge_case_market()
    cutoffs = [
        datetime.min,
        *(datetime(2024, month, 1) for month in range(4, 13)),
        datetime.max,
    ]
    for batch_id, (start, end) in enumerate(itertools.pairwise(cutoffs)):
        data_dir = market.write(
            tmp_path / "data",
            batch_id,
            keep=lambda row: start <= row["received_at"] < end,
        )
        positions_df = stream_trend_positions(spark, data_dir, out_dir=tmp_path / "out")
    assert_same_rows(
        positions_df, run_reference_query(awkward_dir, "stream_trend_positions")
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_initial_and_incremental_batches_recover_from_crash_before_and_after_each_write(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    market = make_edge_case_market()
    run_job = partial(
        STREAMING_JOBS[name], spark, tmp_path / "data", out_dir=tmp_path / "out"
    )
    write_methods = ["merge"] if name == "stream_feed_health" else ["append", "merge"]

    def inject_failure(write_fn, fail_after_write):
        def failing_write(*args, **kwargs):
            if fail_after_write:
                write_fn(*args, **kwargs)
            raise OSError("stopped on purpose")

        return failing_write

    for batch_id in range(2):
        market.write(
            tmp_path / "data",
            batch_id,
            keep=lambda row: (row["received_at"].month > 8) == batch_id,
        )
        for method, fail_after_write in itertools.product(write_methods, (False, True)):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="on purpose"
            ):
                patch.setattr(
                    StoredTable,
                    method,
                    inject_failure(getattr(StoredTable, method), fail_after_write),
                )
                run_job()
        result_df = run_job()
    assert_same_rows(result_df, run_reference_query(awkward_dir, name))


def test_new_days_and_same_day_requotes_do_not_read_closes_log(spark, tmp_path):
    market, days = MarketBuilder(), weekdays(31)
    for i, day in enumerate(days[:-1]):
        market.future("AB Fut", day, 100.0 + i % 7)
    requotes = [
        (days[-2], 90.0, 17),
        (days[-2], 95.0, 18),
        (days[-2], 1.0, 9),
        (days[-1], 99.0, 9),
    ]
    for batch_id, (day, px, hour) in enumerate(requotes):
        market.future("AB Fut", day, px, hour=hour)
        data_dir = market.write(tmp_path / "data", batch_id)
        market.rows["futures_prices"].clear()
        positions_df = stream_trend_positions(spark, data_dir, out_dir=tmp_path / "out")
        for file in tmp_path.glob("out/*_closes/*/part-*"):
            corrupt_file(file)
    assert_same_rows(
        positions_df, run_reference_query(data_dir, "stream_trend_positions")
    )
