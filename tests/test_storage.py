"""Test stored tables, upserts, incremental aggregates, shared scratch storage and exports."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit
from landfall.sources.schemas import schema_of
from landfall.storage import export, files, scratch
from landfall.storage.table import StoredTable
from landfall.storage.tally import IncrementalAggregate
from landfall.storage.upsert import upsert
from tests.comparison import assert_rows
from tests.faults import list_data_files, crash_before_write
from tests.raw_data import create_df

SCHEMA = schema_of(id="bigint", part="string", version="bigint")


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path / "table"), SCHEMA, ("part",))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, list(values))


class TestStoredTable:
    def test_partition_values_round_trip(self, table, rows):
        parts = [
            "07",
            "7",
            "aa",
            "AA",
            "AA ",
            "a/b",
            "a=b%2F+é",
            "*",
            "..",
            "NA",
            "null",
            None,
        ]
        expected = [(i, part, None) for i, part in enumerate(parts)]
        table.write(rows(*expected))
        assert table.read().schema == SCHEMA
        assert_rows(table.read(), expected)

    def test_save_modes(self, table, rows):
        table.write(rows((1, "a", 1)))
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            table.write(rows((2, "b", 1)))
        table.write(rows((3, "c", 1)), "overwrite")
        table.write(rows((4, "c", 1)), "append")
        assert_rows(table.read(), [(3, "c", 1), (4, "c", 1)])

    def test_partition_lost_during_rewrite_is_readable_and_recoverable(
        self, table, rows
    ):
        table.write(rows((1, "a", 1), (2, "b", 1), (3, "c", 1)))
        updated_df = (
            table.read()
            .filter("part < 'c'")
            .withColumn("version", lit(2).cast("bigint"))
        )
        with crash_before_write(2):
            table.rewrite_partitions(updated_df, table.partitions_of(updated_df))
        # Worst-case crash: Spark has deleted a partition but not yet moved its replacement in.
        for path in Path(table.path, "part=a").iterdir():
            path.unlink()

        expected = [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
        assert_rows(table.read(), expected)
        table.recover()
        assert_rows(table.scan().select(*SCHEMA.names), expected)


class TestUpsert:
    STORED = [
        (1, "a b/é", 5),
        (2, None, 5),
        (3, "kept", 5),
        (4, "twice", None),
        (4, "x", None),
    ]
    CHANGES = [(1, "new", 6), (2, "x", 6), (3, "stale", 4), (4, "x", 0), (5, "kept", 1)]
    MERGED = [(1, "new", 6), (2, "x", 6), (3, "kept", 5), (4, "x", 0), (5, "kept", 1)]

    def test_moves_updated_rows_across_partitions_and_preserves_other_files(
        self, table, rows
    ):
        table.write(rows(*self.STORED))
        files_before = list_data_files(table.path)
        upsert(table, rows(*self.CHANGES), "id", "version")
        files_after = list_data_files(table.path)
        assert_rows(table.scan().select(*SCHEMA.names), self.MERGED)
        assert [Path(path).parent.name for path in files_before & files_after] == [
            "part=kept"
        ]

        upsert(table, rows(*self.CHANGES), "id", "version")
        assert list_data_files(table.path) == files_after

    @pytest.mark.parametrize("write", [3, 4, 6, 8])
    def test_retry_after_crash_produces_same_table(self, table, rows, write):
        table.write(rows(*self.STORED))
        with crash_before_write(write):
            upsert(table, rows(*self.CHANGES), "id", "version")
        upsert(table, rows(*self.CHANGES), "id", "version")
        assert_rows(table.scan().select(*SCHEMA.names), self.MERGED)


def test_incremental_aggregate_applies_each_batch_once_and_preserves_other_years(
    spark, tmp_path
):
    aggregate = IncrementalAggregate(
        spark, str(tmp_path), {"day": "date"}, ["n"], {"note": "string"}
    )
    unchanged_day = date(2015, 1, 1)
    retracted_day = date(2016, 1, 1)
    seen_notes = []

    def post_batch(batch_number: int | None, *entries: tuple) -> None:
        def reconcile(incoming_df, posted_df):
            seen_notes.append({row.note for row in posted_df.collect()})
            return incoming_df

        batch_df = create_df(spark, "day date, n bigint, note string", list(entries))
        aggregate.post(batch_df, reconcile, batch_number)

    post_batch(None, (unchanged_day, 1, "a"), (retracted_day, 2, "a"), (None, 3, "a"))
    files_before = list_data_files(tmp_path / "counts")
    post_batch(5, (retracted_day, -2, "b"), (None, 4, "b"))
    post_batch(5, (retracted_day, -2, "b"), (None, 4, "b"))
    post_batch(None)
    assert_rows(aggregate.counts(), [(unchanged_day, 1), (None, 7)])
    assert (seen_notes, aggregate.next_number()) == ([{"a"}, {"a", "b"}], 6)
    unchanged_files = files_before & list_data_files(tmp_path / "counts")
    assert [Path(path).parent.name for path in unchanged_files] == ["year=2015"]


class TestSharedFolder:
    def test_materialize_writes_to_configured_checkpoint_dir(self, spark):
        df = scratch.materialize(spark.range(3))
        assert all(
            spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
        )

    def test_cluster_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))

    def test_temporary_steps_deletes_only_files_created_in_scope(self, spark):
        outer_df = scratch.materialize(spark.range(3))
        with scratch.temporary_steps(spark):
            temp_files = scratch.materialize(outer_df).inputFiles()
        assert not any(files.exists(spark, path) for path in temp_files)
        assert outer_df.count() == 3

    def test_write_record_does_not_overwrite(self, spark, tmp_path):
        path = (tmp_path / "record.json").as_uri()
        files.write_record(spark, path, {"name": "Île"})
        with pytest.raises(FileExistsError):
            files.write_record(spark, path, {})
        assert files.read_record(spark, path) == {"name": "Île"}


class TestExports:
    def test_delimited_round_trip(self, spark, tmp_path):
        texts = [None, "NA", "007", "  x ", '"', 'a,"b"\\', "#x", "\U0001f6eb", " "]
        texts += ["a\nb", "a\r\nb\r"]
        values = [(text, date(1, 1, 1), -1e-300) for text in texts] + [
            (None, None, None)
        ] * 2
        source_df = create_df(spark, "text string, day date, number double", values)
        export.write_delimited(source_df, str(tmp_path / "out"))
        assert_rows(
            export.read_delimited(spark, str(tmp_path / "out"), source_df.schema),
            values,
        )

    def test_checksum_ignores_row_order_but_detects_data_changes(self, rows):
        first = (1, "é", None)
        second = (2, "b", 1)
        third = (3, None, None)
        baseline = export.measure(rows(first, second, third))
        assert baseline[:3] == (3, 3, 2)
        assert export.measure(rows(third, first, second).repartition(2)) == baseline
        replaced_row_df = rows(first, first, third)
        swapped_strings_df = rows((1, "b", None), (2, "é", 1), third)
        moved_null_df = rows(first, second, (None, None, 3))
        for corrupted_df in (replaced_row_df, swapped_strings_df, moved_null_df):
            assert export.measure(corrupted_df).checksum != baseline.checksum

    def test_row_numbers_are_contiguous_across_files(self, spark, tmp_path):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        session.conf.set("spark.sql.files.maxRecordsPerFile", 9)
        names = [None] * 5 + ["A"] * 30 + ["B ", "a", "É", "￮", "\U0001f5fd"]
        sorted_rows = [(i, name, None) for i, name in enumerate(names, 1)]
        unsorted_df = create_df(
            session, SCHEMA, random.Random(0).sample(sorted_rows, len(sorted_rows))
        )

        export.write_sorted(unsorted_df, str(tmp_path / "out"), ["part"])
        numbered_df = export.read_with_row_numbers(
            session, str(tmp_path / "out"), SCHEMA
        )
        assert (
            len({name.split("-")[1] for name in list_data_files(tmp_path / "out")}) > 1
        )
        assert_rows(numbered_df, [(row[0], *row) for row in sorted_rows])
