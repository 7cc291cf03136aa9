"""Tests that reruns, restarts and incremental updates produce the same tables as a single clean run."""

import itertools
import os
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from hedgerow.plans import market_data
from hedgerow.plans.tables import Tables
from hedgerow.settings import DEFAULTS
from hedgerow.sources.stored import StoredTable
from tests.helpers import assert_same_rows, run_reference_query, snapshot_mtimes
from tests.market import MarketBuilder


class SimulatedFailure(Exception):
    pass


def inject_merge_failure(monkeypatch, table_name):
    original_merge = StoredTable.merge

    def failing_merge(table, df, *args):
        if f"/{table_name}/" in table.next_version_path():
            df.limit(1).write.parquet(table.next_version_path())
            monkeypatch.undo()
            raise SimulatedFailure
        return original_merge(table, df, *args)

    monkeypatch.setattr(StoredTable, "merge", failing_merge)


def assert_stored_matches_reference(spark, data_dir, out_dir, *table_names):
    for name in table_names:
        assert_same_rows(
            StoredTable(spark, out_dir / name).read(),
            run_reference_query(data_dir, name),
        )


@pytest.mark.parametrize(
    "job", [market_data.collect_market_data, market_data.collect_level_data]
)
def test_rerun_writes_no_files(spark, awkward_dir, tmp_path, job):
    first_result = job(spark, awkward_dir, out_dir=tmp_path).toArrow()
    original_mtimes = snapshot_mtimes(tmp_path)
    assert_same_rows(job(spark, awkward_dir, out_dir=tmp_path), first_result)
    assert snapshot_mtimes(tmp_path) == original_mtimes


def test_setting_change_rebuilds_only_dependent_tables(spark, awkward_dir, tmp_path):
    table_names = ("futures_panel", "crossover_signal", "trend_grid")
    Tables(spark, awkward_dir, tmp_path).store(*table_names)
    rerun = Tables(
        spark, awkward_dir, tmp_path, replace(DEFAULTS, crossover_pair=(8, 32))
    ).store(*table_names)
    assert rerun.outcomes == {
        "futures_panel": "reused",
        "crossover_signal": "built",
        "trend_grid": "reused",
    }
    expected = (
        run_reference_query(awkward_dir, "crossovers")
        .to_pandas()
        .query("short_window == 8")
    )
    assert_same_rows(rerun.crossover_signal, expected[rerun.crossover_signal.columns])


def test_detects_input_change_with_same_file_size(spark, tmp_path):
    market = MarketBuilder()
    universe_path = tmp_path / "data" / "hedge_universe.parquet" / "0.parquet"
    market.book(1, "IX", ["AB"])
    for root in ("AB", "CD"):
        market.future(f"{root} Fut", date(2024, 1, 2), 100.0, 5.0)
    data_dir = market.write(tmp_path / "data")
    original_size = universe_path.stat().st_size
    Tables(spark, data_dir, tmp_path / "out").store("futures_levels", "futures_panel")
    pq.write_table(
        pq.read_table(universe_path).set_column(1, "ticker", [["CD"]]), universe_path
    )
    assert universe_path.stat().st_size == original_size
    rerun = Tables(spark, data_dir, tmp_path / "out").store(
        "futures_levels", "futures_panel"
    )
    assert rerun.outcomes == {"futures_levels": "built", "futures_panel": "reused"}
    assert rerun.futures_levels.first().contract == "CD"


@pytest.mark.parametrize("verify", [False, True])
def test_corrupt_data_page_triggers_rebuild(spark, awkward_dir, tmp_path, verify):
    Tables(spark, awkward_dir, tmp_path).store("misc_series")
    part_file = max(
        tmp_path.glob("misc_series/*/part-*"), key=lambda path: path.stat().st_size
    )
    content = bytearray(part_file.read_bytes())
    original_stat = part_file.stat()
    column_chunk = pq.read_metadata(part_file).row_group(0).column(2)
    part_file.with_name(f".{part_file.name}.crc").unlink()
    part_file.touch()
    assert (
        Tables(spark, awkward_dir, tmp_path, verify=verify)
        .store("misc_series")
        .outcomes["misc_series"]
        == "reused"
    )

    # Simulate corruption by flipping one bit of one value. The page still decodes and the footer stays intact.
    content[
        (column_chunk.dictionary_page_offset or column_chunk.data_page_offset)
        + column_chunk.total_compressed_size
        - 3
    ] ^= 1
    part_file.write_bytes(content)
    if verify:
        os.utime(part_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert (
        Tables(spark, awkward_dir, tmp_path, verify=verify)
        .store("misc_series")
        .outcomes["misc_series"]
        == "built"
    )
    assert_stored_matches_reference(spark, awkward_dir, tmp_path, "misc_series")
