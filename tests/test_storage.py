"""Tests for stored tables, the archive's physical layout, the catalog table and text exports."""

from datetime import datetime
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from querytrail.functions.clock import DAY, HOUR
from querytrail.operators import maintenance
from querytrail.plans import storage
from querytrail.reports.storage import column_profile, differing_rows, layout_report
from querytrail.schema import DICTIONARY_COLUMNS, EVENT_COLUMNS
from querytrail.sources import files, stored_table, text_files
from querytrail.sources.archive import Archive, parquet_options
from querytrail.sources.catalog import create_archive, insert_by_name, open_archive
from querytrail.sources.stored_table import Batch, StoredTable
from tests.builders import (
    NOON,
    make_df_from_columns,
    event_row,
    make_events_df,
    local_files,
    read_rows,
    values,
)
from tests.faults import dying_before_commit


def make_id_table(spark, path):
    return StoredTable(spark, str(path), spark.range(0).schema)


def test_batch_append_is_idempotent_across_instances(spark, tmp_path):
    for _ in range(2):
        make_id_table(spark, tmp_path).append(spark.range(3), Batch("loader", 0))
    make_id_table(spark, tmp_path).append(spark.range(1), Batch("another", 0))
    assert values(make_id_table(spark, tmp_path).read(), "id") == [0, 0, 1, 2]


def test_uncommitted_files_are_not_visible_to_readers(spark, tmp_path):
    table = make_id_table(spark, tmp_path)
    with dying_before_commit(table.path):
        table.append(spark.range(3), Batch("loader"))
    assert table.read().isEmpty() and len(table.leftover_folders()) == 1
    table.append(spark.range(3), Batch("loader"))
    assert values(table.read(), "id") == [0, 1, 2]


def test_table_loads_latest_manifest_and_prunes_old_manifests(spark, tmp_path):
    table = make_id_table(spark, tmp_path)
    table.append(spark.range(1), Batch("early"))
    for row_id in range(1, 12):
        replaced_folders = [
            folder for folder, label in table.folders().items() if not label
        ]
        table.commit(
            table.stage(spark.range(row_id, row_id + 1)), retire=replaced_folders
        )
        reopened = make_id_table(spark, tmp_path)
        assert values(reopened.read(), "id") == [0, row_id] and reopened.holds(
            Batch("early")
        )
    assert len(files.list_names(spark, f"{table.path}/_manifests")) == 8


def test_concurrent_rewrites_of_same_folder_conflict(spark, tmp_path):
    first_writer = make_id_table(spark, tmp_path)
    second_writer = make_id_table(spark, tmp_path)
    first_writer.append(spark.range(2))
    original_folders = second_writer.folders()
    first_writer.commit(first_writer.stage(spark.range(5, 7)), retire=original_folders)
    with pytest.raises(RuntimeError, match="another job"):
        second_writer.commit(
            second_writer.stage(spark.range(2)), retire=original_folders
        )
    assert values(second_writer.read(), "id") == [5, 6]


def test_compaction_merges_small_folders_and_preserves_batch_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "COMPACT_FROM_FOLDERS", 4)
    table = make_id_table(spark, tmp_path)
    table.append(spark.range(-100_000, 0))
    large_files = local_files(table.read())
    for batch_id in range(6):
        table.append(spark.range(batch_id, batch_id + 1), Batch("loader", batch_id))
        table.compact()
    table.append(spark.range(9), Batch("loader", 0))
    assert len(table.folders()) < 4 and set(large_files) < set(
        local_files(table.read())
    )
    assert values(table.read().filter("id >= 0"), "id") == list(range(6))


def test_only_folders_created_by_current_run_are_deleted(spark, tmp_path, monkeypatch):
    table = make_id_table(spark, tmp_path)
    table.append(spark.range(1))
    previous_run_files = local_files(table.read())
    monkeypatch.setattr(files, "_made_in_this_run", set())
    table.append(spark.range(1))
    all_files = local_files(table.read())
    table.commit(retire=table.folders())
    files.discard(spark, files.new_folder_path(spark, str(tmp_path), "own-") + "/..")
    assert [path for path in all_files if path.exists()] == previous_run_files
    assert table.leftover_folders() == [
        files.qualify_path(spark, str(previous_run_files[0].parent))
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.shared_folder(cluster_session)


def test_archive_files_are_date_partitioned_sorted_bounded_and_dictionary_encoded(
    spark, tmp_path
):
    rows = [
        event_row(NOON + hour * 7 % 48 * HOUR, user=f"u{hour % 2}")
        for hour in range(480)
    ]
    archive = Archive(spark, str(tmp_path / "with space"))
    archive.append_events(make_events_df(spark, rows), max_file_events=60)
    assert archive.partitions() == ["2025-04-14", "2025-04-15", "2025-04-16"]
    for path in local_files(archive.read()):
        parquet_file = pq.ParquetFile(path)
        event_times = parquet_file.read()["event_time"].to_pylist()
        assert parquet_file.schema.names == list(EVENT_COLUMNS)
        assert len(event_times) <= 60 and event_times == sorted(event_times)
        assert {f"event_date={time.date()}" for time in event_times} == {
            path.parent.name
        }
        column_chunks = dict(
            zip(
                EVENT_COLUMNS, map(parquet_file.metadata.row_group(0).column, range(42))
            )
        )
        codecs = duckdb.execute(
            "SELECT compression FROM parquet_metadata(?)", [str(path)]
        )
        assert set(codecs.fetchall()) == {("LZ4",)}
        assert all(
            column_chunks[name].has_dictionary_page for name in DICTIONARY_COLUMNS
        )
        assert column_chunks["event_time"].statistics.has_min_max


def test_layout_report_detects_unsorted_and_mispartitioned_rows(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    events_df = make_events_df(
        spark, [event_row(NOON + DAY), event_row(NOON)]
    ).coalesce(1)
    archive.append(events_df.withColumn("event_date", F.expr("DATE '2025-04-14'")))
    assert layout_report(archive.read()).first()[1:] == (2, 1, 1)


def test_equality_filters_work_on_large_lz4_dictionaries(spark, tmp_path):
    rows = [event_row(user=f"{i % 2_000:064d}") for i in range(12_000)]
    archive = Archive(spark, str(tmp_path))
    archive.append_events(make_events_df(spark, rows))
    for stored_df in (archive.read(), spark.read.parquet(str(tmp_path))):
        assert stored_df.filter(F.col("user") == f"{7:064d}").count() == 6


def test_time_range_read_prunes_partitions(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.append_events(
        make_events_df(spark, [event_row(NOON + day * DAY) for day in range(4)])
    )
    result_df = archive.read_between(datetime(2025, 4, 15, 12), datetime(2025, 4, 17))
    assert values(result_df, "event_time") == [NOON + DAY, NOON + 2 * DAY]
    assert [path.parent.name[-2:] for path in local_files(result_df)] == ["15", "16"]


def test_all_codecs_preserve_rows_and_compression_reduces_size(spark, sample_dir):
    uncompressed, lz4, zstd = sorted(
        storage.write_with_each_codec(spark, sample_dir).collect()
    )
    source_rows = read_rows(sample_dir, "statement_archive")
    expected_totals = (
        len(source_rows),
        sum(len(row["query"].encode()) for row in source_rows),
        0,
    )
    assert [stats[:2] for stats in (uncompressed, lz4, zstd)] == [
        (0, "none"),
        (1, "lz4"),
        (2, "zstd"),
    ]
    assert {stats[2:5] for stats in (uncompressed, lz4, zstd)} == {expected_totals}
    assert 0 < zstd.stored_bytes < lz4.stored_bytes < uncompressed.stored_bytes
    with pytest.raises(ValueError, match="compression"):
        parquet_options(3)


def test_differing_rows_accounts_for_duplicates(spark):
    base_row = event_row()
    modified_row = event_row(read_prev=1)
    copies = {
        0: [base_row, base_row],
        1: [base_row],
        2: [base_row, modified_row],
        3: [],
    }
    diff_counts_df = differing_rows(
        make_events_df(spark, [base_row, base_row]),
        {i: make_events_df(spark, rows) for i, rows in copies.items()},
    )
    assert dict(diff_counts_df.collect()) == {0: 0, 1: 1, 2: 2, 3: 2}


def test_catalog_table_replaces_stale_table_and_fills_defaults(spark, tmp_path):
    spark.range(1).write.option("path", str(tmp_path / "stale")).saveAsTable(
        "events_raw"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        create_archive(spark, str(tmp_path))
    table_name = create_archive(spark, str(tmp_path), replace=True)
    rows = [event_row(NOON - offset, user="app", query="q") for offset in range(3)]
    insert_by_name(
        make_events_df(spark, rows).select("query", "event_time"), table_name
    )

    assert table_name == "`default`.`events_raw`"
    profile = sorted(column_profile(spark.table(table_name)).collect())
    assert [row.column_name for row in profile] == list(EVENT_COLUMNS)
    assert {row.row_count for row in profile} == {3}
    assert [row.column_name for row in profile if row.set_values] == [
        "event_time",
        "query",
    ]
    (path,) = local_files(spark.table(table_name))
    event_times = pq.ParquetFile(path).read()["event_time"].to_pylist()
    assert path.parent.name == "event_date=2025-04-14" and event_times == sorted(
        event_times
    )


def test_sql_returns_no_duplicates_after_maintenance_by_later_process(
    spark, tmp_path, monkeypatch
):
    table_name = create_archive(spark, str(tmp_path / "with space"), table="maintained")
    event_times = [NOON - 100 * DAY, NOON - 3 * DAY, NOON]
    insert_by_name(
        make_events_df(spark, [event_row(time) for time in event_times]), table_name
    )
    monkeypatch.setattr(files, "_made_in_this_run", set())
    path_based_archive = Archive(spark, open_archive(spark, table_name).path)
    for job in (maintenance.expire_events, maintenance.recompress_aged):
        assert job(path_based_archive, datetime(2025, 4, 14))
    assert (
        values(spark.sql("SELECT * FROM maintained WHERE query = ''"), "event_time")
        == event_times[1:]
    )


def test_catalog_rejects_invalid_names_and_unrelated_managed_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="not a valid"):
        create_archive(spark, str(tmp_path), table="a`b")
    spark.range(1).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="managed"):
        create_archive(spark, str(tmp_path), table="precious", replace=True)
    assert spark.table("precious").count() == 1
    with pytest.raises(ValueError, match="not made by create_archive"):
        open_archive(spark, "precious")


def test_json_lines_export_matches_wire_format(spark, tmp_path):
    row = event_row(
        query='"\\b\n\r\t\x08\x0c\x1f/🙂', lock_time_secs=1e-6, in_transaction=True
    )
    text_files.export_json_lines(make_events_df(spark, [row]), str(tmp_path / "out"))
    content = b"".join(
        path.read_bytes() for path in (tmp_path / "out").glob("part-*")
    ).decode()
    assert content.startswith(
        r'{"query":"\"\\b\n\r\t\u0008\u000c\u001f/🙂","user":"","client_ip":"","schema":"",'
        f'"sql_command":"","connection_id":0,"in_transaction":1,"event_time":{NOON},'
        '"query_time_secs":0.000000,"lock_time_secs":0.000001,"rows_sent":0,'
    )
    assert content.endswith('"read_rnd_next":0}\n') and content.count("\n") == 1


def test_every_tsv_file_begins_with_header(spark, tmp_path):
    df = make_df_from_columns(
        spark, user=["#a", "", ' "b" '], query=["it's\t\\", None, "\x00\r\n "]
    )
    text_files.export_tsv(df.repartition(3), str(tmp_path / "out"))
    contents = [
        path.read_bytes().decode() for path in (tmp_path / "out").glob("part-*")
    ]
    assert all(content.startswith("user\tquery\n") for content in contents)
    lines = [line for content in contents for line in content.split("\n")[1:-1]]
    assert sorted(lines) == sorted(["#a\tit\\'s\\t\\\\", "\t\\N", ' "b" \t\x00\\r\\n '])
