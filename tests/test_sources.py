"""Test input readers, the price archive, and stored tables."""

from datetime import date, datetime
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hedgerow.plans.market_data import misc_series
from hedgerow.sources.folders import Folder, new_run_folder
from hedgerow.sources.inputs import SchemaError, read_input
from hedgerow.sources.stored import DELETED_COLUMN, StoredTable
from hedgerow.sources.ticker_files import (
    compute_group_count,
    read_ticker_files,
    write_ticker_files,
)
from tests.helpers import assert_same_rows, corrupt_file

NOON = datetime(2024, 1, 2, 12)


def write_prices(data_dir, **overrides):
    defaults = {
        "quote_id": [1],
        "quote_ts": [NOON],
        "ticker": ["AB Fut"],
        "px_last": [1.5],
        "received_at": [NOON],
    }
    columns = {
        name: values
        for name, values in (defaults | overrides).items()
        if values is not None
    }
    pq.write_table(pa.table(columns), data_dir / "futures_prices.parquet")
    return str(data_dir)


def test_schema_error_reports_all_missing_and_mistyped_columns(spark, tmp_path):
    error_pattern = (
        "futures_prices .* ticker is missing; column px_last is string, expected double"
    )
    with pytest.raises(SchemaError, match=error_pattern):
        read_input(
            spark,
            write_prices(tmp_path, ticker=None, px_last=["1.5"]),
            "futures_prices",
        )


def test_narrower_types_and_extra_columns_are_accepted(spark, tmp_path):
    narrow_columns = {
        "quote_id": pa.array([1], pa.int32()),
        "px_last": pa.array([1.5], pa.float32()),
    }
    data_dir = write_prices(
        tmp_path, quote_ts=[date(2024, 1, 2)], note=["x"], **narrow_columns
    )
    assert read_input(spark, data_dir, "futures_prices").collect() == [
        (1, datetime(2024, 1, 2), "AB Fut", 1.5, NOON)
    ]


def test_nanosecond_timestamps_are_read_when_enabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    data_dir = write_prices(tmp_path, quote_ts=pa.array([NOON], pa.timestamp("ns")))
    assert read_input(session, data_dir, "futures_prices").first().quote_ts == NOON


def test_run_folders_are_unique_and_under_checkpoint_dir(spark):
    assert new_run_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_run_folder(spark) != new_run_folder(spark)


def test_run_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_run_folder(cluster_session)


def test_price_archive_round_trips_requested_contracts(spark, awkward_dir, tmp_path):
    prices_df = read_input(spark, awkward_dir, "futures_prices")
    archive_dir = str(tmp_path / "archive")
    write_ticker_files(prices_df, archive_dir, n_groups=32)
    roots = ["AA05", "ÉÉ07", "X" * 1200, "a/b=c%", "UNQUOTED", ""]
    loaded_df = read_ticker_files(
        spark,
        archive_dir,
        spark.createDataFrame([(root,) for root in roots], "contract string"),
    )
    keyed_df = prices_df.selectExpr("*", "split_part(ticker, ' ', 1) AS contract")
    assert_same_rows(
        loaded_df.select(*prices_df.columns),
        keyed_df.filter(keyed_df.contract.isin(roots[:-1])).drop("contract"),
    )


@pytest.mark.parametrize("most_named", [0, 1000])
def test_price_archive_reads_only_files_for_requested_contracts(
    spark, awkward_dir, tmp_path, monkeypatch, most_named
):
    monkeypatch.setattr("hedgerow.sources.ticker_files._MOST_NAMED_ROOTS", most_named)
    prices_df = read_input(spark, awkward_dir, "futures_prices")
    write_ticker_files(
        prices_df, str(tmp_path / "archive"), compute_group_count(1 << 30)
    )
    unrelated_files = [
        file
        for file in tmp_path.rglob("part-*")
        if "AA05" not in pq.read_table(file)["contract"].to_pylist()
    ]
    assert len(unrelated_files) == len(list(tmp_path.rglob("part-*"))) - 1 > 8
    for file in unrelated_files:
        corrupt_file(file)
    loaded_df = read_ticker_files(
        spark, str(tmp_path / "archive"), spark.sql("SELECT 'AA05' AS contract")
    )
    assert len(loaded_df.collect()) == prices_df.filter("ticker LIKE 'AA05 %'").count()


def test_table_lists_versions_only_once(spark, tmp_path, monkeypatch):
    table = StoredTable(spark, tmp_path)
    other_writer = StoredTable(spark, tmp_path)
    table.write(spark.range(1))
    other_writer.write(spark.range(2))
    monkeypatch.delattr(Folder, "names")
    table.merge(spark.range(3), ["id"])
    assert other_writer.read().count() == 3


def test_incomplete_price_archive_is_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_ticker_files(
            spark, str(tmp_path), spark.createDataFrame([], "contract string")
        )


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    assert not table.is_usable()
    table.write(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('stopped')) AS id")
        )
    spark.range(50).write.parquet(table.next_version_path())
    assert table.is_usable() and table.read().count() == 3


@pytest.mark.parametrize("damage", ["lose", "garble", "manifest"])
def test_corrupted_table_is_unusable_until_rewritten(spark, tmp_path, damage):
    table = StoredTable(spark, tmp_path)
    table.write(spark.range(100))
    file = next(
        tmp_path.glob("*/_manifest.json" if damage == "manifest" else "*/part-*")
    )
    if damage == "lose":
        file.unlink()
    else:
        # Simulate corruption without changing the file size.
        file.write_bytes(b"x" * file.stat().st_size)
    assert not table.is_usable()
    table.write(spark.range(5))
    assert table.is_usable() and table.read().count() == 5


@pytest.mark.parametrize("n_stored, is_rewritten", [(3, True), (100_000, False)])
def test_merge_applies_upserts_and_deletes(spark, tmp_path, n_stored, is_rewritten):
    table, expected = StoredTable(spark, tmp_path), dict.fromkeys(range(n_stored), -1)
    table.write(spark.range(n_stored).selectExpr("int(id) AS k", "-1 AS v"))
    [initial_path] = table.current_paths()
    for step in range(10):
        changes = [(key, step, (key + step) % 3 == 0) for key in range(step, step + 4)]
        table.merge(
            spark.createDataFrame(changes, f"k int, v int, {DELETED_COLUMN} boolean"),
            ["k"],
        )
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert sorted(table.read().collect()) == sorted(
            item for item in expected.items() if item[1] is not None
        )
    assert len(table.current_paths()) < 5
    assert (initial_path not in table.current_paths()) == is_rewritten


def test_appends_are_compacted_periodically(spark, tmp_path):
    table, counts = StoredTable(spark, tmp_path), []
    for _ in range(10):
        assert (
            table.append(spark.range(2), condense=lambda df: df.distinct()).count() == 2
        )
        counts.append(table.read().count())
    assert counts == [2, 4, 6, 8, 10, 12, 14, 16, 2, 4]


def test_deltas_without_base_version_are_unusable(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.write(spark.range(100))
    table.merge(spark.range(2), ["id"])
    (tmp_path / "v00000001" / "_manifest.json").unlink()
    assert not table.is_usable()
    with pytest.raises(ValueError, match="lost its subfolder v00000001"):
        table.read()
