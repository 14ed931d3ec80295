"""Streaming results do not depend on batching, restarts or replayed batches."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest

from matinee.operators import lookup
from matinee.streaming import jobs, jobs_sql, keyed_table
from tests.helpers import add_rows, query_duckdb, assert_same_rows, read_rows

STREAM_SOURCE_TABLES = {
    "stream_rating_ingest": "rating_lines",
    "stream_user_rating_stats": "ratings",
    "stream_latest_ratings": "rating_lines",
    "stream_daily_rating_error": "ratings",
    "stream_page_predictions": "page_lines",
}


def _split_input(source_dir, target_dir, table):
    """Copy the dataset with half of one table's rows; return its path and the remaining rows."""
    shutil.copytree(
        source_dir, target_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    rows = [tuple(row.values()) for row in read_rows(source_dir, table)]
    return add_rows(target_dir, table, rows[::2], n_files=2), rows[1::2]


def _delete_last_commits(output_dir):
    """Simulate each query stopping after writing its last batch but before committing it."""
    for commits_dir in Path(output_dir).glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_restarted_stream_does_not_lose_or_duplicate_rows(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_SNAPSHOT", 2)
    job = getattr(jobs, name)
    output_dir = str(tmp_path / "out")
    data_dir, remaining_rows = _split_input(
        odd_dir, tmp_path / "data", STREAM_SOURCE_TABLES[name]
    )
    reference_sql = getattr(jobs_sql, name.upper())
    assert_same_rows(
        job(spark, data_dir, output_dir, files_per_batch=1),
        query_duckdb(data_dir, reference_sql),
    )
    _delete_last_commits(output_dir)
    add_rows(data_dir, STREAM_SOURCE_TABLES[name], remaining_rows, n_files=2)
    assert_same_rows(
        job(spark, data_dir, output_dir, files_per_batch=1),
        query_duckdb(odd_dir, reference_sql),
    )


def test_page_model_is_fitted_only_once(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    data_dir, remaining_rows = _split_input(odd_dir, tmp_path / "data", "page_lines")
    jobs.stream_page_predictions(spark, data_dir, output_dir)
    add_rows(data_dir, "page_lines", remaining_rows)
    add_rows(
        data_dir, "labeled_pages", [(10**6, "", "", "", "", "1e9", *["0"] * 21, "1")]
    )
    expected = query_duckdb(odd_dir, jobs_sql.STREAM_PAGE_PREDICTIONS).sort_by(
        "line_no"
    )
    assert (
        query_duckdb(data_dir, jobs_sql.STREAM_PAGE_PREDICTIONS).sort_by("line_no")
        != expected
    )
    assert_same_rows(
        jobs.stream_page_predictions(spark, data_dir, output_dir), expected
    )


def test_snapshot_rewrites_only_changed_buckets_and_writer_lists_versions_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_SNAPSHOT", 1)
    versions_spy = Mock(wraps=keyed_table.versions)
    monkeypatch.setattr(keyed_table, "versions", versions_spy)
    table = jobs.daily_errors_table(str(tmp_path))
    for batch_id, days in enumerate([range(20), [3], [7], [7]]):
        table.upsert(
            spark.createDataFrame([(day, 1, 0, 0.0) for day in days], table.schema),
            batch_id,
        )
    assert versions_spy.call_count == 1
    first, second = (
        list(Path(table.path).glob(f"v*{version}-*/bucket=*")) for version in (1, 3)
    )
    assert len(first) > 10 and len(second) == 1
    counts = {row.day_start: row.n_ratings for row in table.read(spark).collect()}
    assert counts == dict.fromkeys(range(20), 1) | {3: 2, 7: 3}


def test_model_broadcast_size_is_checked_once_across_batches(
    spark, odd_dir, tmp_path, monkeypatch
):
    fits_broadcast_spy = Mock(wraps=lookup.fits_broadcast)
    monkeypatch.setattr(lookup, "fits_broadcast", fits_broadcast_spy)
    data_dir, _ = _split_input(odd_dir, tmp_path / "data", "ratings")
    jobs.stream_daily_rating_error(
        spark, data_dir, str(tmp_path / "out"), files_per_batch=1
    )
    assert len(list(tmp_path.glob("out/daily_errors/v*"))) == 2
    key_columns = [
        call.args[0].columns[0] for call in fits_broadcast_spy.call_args_list
    ]
    assert key_columns == ["item_id", "user_id"]
