"""Test table refresh jobs for idempotency, crash recovery and out-of-order input."""

from datetime import date
from pathlib import Path

import pytest

from landfall.definitions import get_definition
from landfall.model.arrivals import arrival_rows
from landfall.model.feed import VERSIONED_ARRIVALS, FULL_ARRIVALS, to_messages
from landfall.model.lake import Lake
from landfall.model.tables import AIRPORT, ARRIVALS, DEMOGRAPHICS
from landfall.plans.backfill import Backfill, run_monthly_update
from landfall.plans.build import ensure_lake_with_table, load_table
from landfall.plans.compaction import compact_table
from landfall.plans.dashboard import Dashboard, refresh_dashboard
from landfall.plans.deliveries import (
    append_arrivals,
    merge_arrivals,
    get_null_key_quarantine,
)
from landfall.plans.editions import refresh_airports, refresh_demographics_states
from landfall.plans.history import build_version_history
from landfall.sources.extracts import land_extracts
from landfall.sources.readers import read_raw
from landfall.sources.schemas import (
    AIRPORT_FIELDS,
    ARRIVALS_FEED,
    ARRIVALS_RAW,
    schema_of,
)
from landfall.storage import files
from landfall.storage.table import StoredTable
from tests.comparison import assert_matches_sql, assert_rows, collect_sorted_rows
from tests.faults import list_data_files, stopped_at, crash_before_write
from tests.raw_data import NAN, arrival, to_sas_date, create_df, make_feed_row

APRIL_15 = date(2016, 4, 15)


@pytest.fixture
def raw(spark):
    return lambda *rows: create_df(spark, ARRIVALS_RAW.schema, list(rows))


@pytest.fixture
def feed(spark):
    return lambda *rows: create_df(spark, ARRIVALS_FEED.schema, list(rows))


class TestDeliveries:
    DELIVERY = (
        make_feed_row(12, 1, i94addr="CC", visatype=None),
        make_feed_row(11, 1, i94addr="DD"),
        make_feed_row(13, 3),
        *[make_feed_row(14, NAN)] * 2,
    )

    @pytest.fixture
    def lake(self, spark, tmp_path, raw) -> Lake:
        raw_df = raw(
            arrival(1, i94addr="BB"), arrival(1, i94res=None), arrival(2), arrival(None)
        )
        lake = Lake(spark, str(tmp_path))
        load_table(lake, ARRIVALS, arrival_rows(raw_df))
        return lake

    def test_append_inserts_only_new_ids_and_is_idempotent(self, spark, lake, feed):
        files_before = list_data_files(lake.path("arrivals"))
        assert_rows(
            append_arrivals(lake, feed(*self.DELIVERY)).select("immi_id"), [(3,)]
        )
        assert append_arrivals(lake, feed(*self.DELIVERY)).isEmpty()
        assert files_before < list_data_files(lake.path("arrivals"))
        assert lake.read(ARRIVALS).count() == 5
        assert_rows(
            get_null_key_quarantine(spark, lake.root).read().select("feed_seq"), [(14,)]
        )

    def test_merge_replaces_all_versions_and_ignores_stale_updates(
        self, spark, lake, feed
    ):
        merge_arrivals(lake, feed(*self.DELIVERY))
        merge_arrivals(
            lake, feed(make_feed_row(10, 1, i94addr="EE"), *self.DELIVERY[1:])
        )
        merged_df = lake.read(VERSIONED_ARRIVALS)
        assert_rows(
            merged_df.select("immi_id", "arrival_state", "visa_type", "feed_seq"),
            [
                (1, "CC", None, 12),
                (2, "AA", "B2", None),
                (3, "AA", "B2", 13),
                (None, "AA", "B2", None),
            ],
        )
        assert_rows(
            get_null_key_quarantine(spark, lake.root).read().select("feed_seq"), [(14,)]
        )


class TestDashboard:
    @pytest.fixture
    def dashboard(self, spark, tmp_path, raw) -> Dashboard:
        earlier_date = to_sas_date("2015-12-30")
        raw_df = raw(
            arrival(1, arrdate=earlier_date), arrival(1), arrival(2), arrival(None)
        )
        dashboard = Dashboard(Lake(spark, str(tmp_path)))
        dashboard.load(arrival_rows(raw_df))
        return dashboard

    def test_corrections_move_record_between_groups(self, dashboard, feed):
        dashboard.apply(
            feed(make_feed_row(20, 1, i94port=None, depdate=to_sas_date("2016-05-01")))
        )
        corrected_counts = [(APRIL_15, "AAA", 2, 0), (APRIL_15, None, 1, 1)]
        assert_rows(dashboard.counts(), corrected_counts)
        dashboard.apply(feed(make_feed_row(19, 1, i94port="OLD")))
        assert_rows(dashboard.counts(), corrected_counts)
        dashboard.apply(feed(make_feed_row(21, 1), make_feed_row(22, 3, arrdate=None)))
        assert_rows(dashboard.counts(), [(APRIL_15, "AAA", 3, 0), (None, "AAA", 1, 0)])

    @pytest.mark.parametrize("write", [3, 4, 5, 6])
    def test_retry_after_crash_does_not_double_count(self, dashboard, feed, write):
        ledger_files_before = list_data_files(Path(dashboard.root, "ledger"))
        batch_df = feed(make_feed_row(20, 1, i94port="BBB"), make_feed_row(21, 3))
        with crash_before_write(write):
            dashboard.apply(batch_df)
        dashboard.apply(batch_df)
        assert_rows(
            dashboard.counts(), [(APRIL_15, "AAA", 3, 0), (APRIL_15, "BBB", 1, 0)]
        )
        assert ledger_files_before < list_data_files(Path(dashboard.root, "ledger"))

    def test_ledger_stores_each_version_once_without_reversals(
        self, spark, dashboard, feed
    ):
        for feed_seq in (20, 21, 21, 19):
            dashboard.apply(feed(make_feed_row(feed_seq, 2, i94port=f"P{feed_seq}")))
        ledger_df = spark.read.parquet(f"{dashboard.root}/ledger").filter("immi_id = 2")
        assert_rows(
            ledger_df.select("feed_seq", "n_arrivals"), [(None, 1), (20, 1), (21, 1)]
        )

    def test_late_initial_load_keeps_latest_version(self, spark, tmp_path, feed):
        dashboard = Dashboard(Lake(spark, str(tmp_path)))
        dashboard.apply(
            feed(
                make_feed_row(20, 1, i94port="OLD"), make_feed_row(22, 2, i94port="NEW")
            )
        )
        initial_df = feed(
            make_feed_row(21, 1, i94port="NEW"), make_feed_row(19, 2, i94port="OLD")
        )
        counts_df = refresh_dashboard(dashboard, to_messages(initial_df), feed())
        assert_rows(counts_df.select("entry_port", "n_arrivals"), [("NEW", 2)])

    def test_second_initial_load_raises(self, dashboard, raw):
        with pytest.raises(FileExistsError):
            dashboard.load(arrival_rows(raw(arrival(9))))


def test_backfill_resumes_after_crash_before_ledger_write(spark, tmp_path, raw):
    months = {1: [1, 1, 2], 2: [2, 3, None], 10: [3], None: [None, 4]}
    landing = str(tmp_path / "landing")
    land_extracts(
        raw(*(arrival(n, i94mon=m) for m, ids in months.items() for n in ids)), landing
    )
    backfill = Backfill(Lake(spark, str(tmp_path / "lake")))

    with stopped_at(files, "write_record", call=2):
        backfill.run(landing)
    assert backfill.arrivals().count() == 2
    assert [backfill.run(landing), backfill.run(landing)] == [3, 0]
    expected = [
        (2016, 1, 3, 2, 2),
        (2016, 2, 3, 2, 4),
        (2016, 10, 1, 0, 4),
        (2016, None, 2, 1, 5),
    ]
    assert_rows(backfill.ledger(), expected)
    backfill.publish()
    assert_rows(
        backfill.lake.read(ARRIVALS).select("immi_id"),
        [(None,), (1,), (2,), (3,), (4,)],
    )


def test_monthly_update_ingests_late_files_and_new_months(spark, tmp_path, raw, feed):
    landing = str(tmp_path / "landing")
    lake = Lake(spark, str(tmp_path / "lake"))
    first_batch = [arrival(1), arrival(2), arrival(None)]
    second_batch = [
        arrival(2),
        arrival(3),
        arrival(None, i94mon=5),
        arrival(4, i94mon=5),
    ]
    land_extracts(raw(*first_batch), landing)
    run_monthly_update(lake, landing)

    land_extracts(raw(*second_batch), landing, "append")
    # The third call writes the publish record, after the rows are already in the table.
    with stopped_at(files, "write_record", call=3):
        run_monthly_update(lake, landing)
    published_df = run_monthly_update(lake, landing).select("immi_id", "first_delivery")
    assert_rows(published_df, [(None, 1), (1, 1), (2, 1), (3, 2), (4, 2)])
    assert_rows(
        lake.read(ARRIVALS),
        collect_sorted_rows(arrival_rows(raw(*first_batch, *second_batch))),
    )
    assert_rows(Backfill(lake).ledger(), [(2016, 4, 5, 4, 4), (2016, 5, 2, 1, 5)])

    files_before = list_data_files(lake.root)
    run_monthly_update(lake, landing)
    assert list_data_files(lake.root) == files_before

    merge_arrivals(lake, feed(make_feed_row(9, 1)))
    lineage_df = lake.read(FULL_ARRIVALS).select(
        "immi_id", "first_delivery", "feed_seq"
    )
    assert_rows(
        lineage_df.filter("immi_id < 4"), [(1, None, 9), (2, 1, None), (3, 2, None)]
    )


@pytest.mark.parametrize("block_messages", [1, 3])
def test_version_history_matches_sql_when_hot_keys_are_split_into_blocks(
    spark, awkward_dir, small_dir, block_messages
):
    data_dir = small_dir if block_messages == 1 else awkward_dir
    history_df = build_version_history(
        read_raw(spark, data_dir, ARRIVALS_FEED), block_messages
    )
    assert_matches_sql(history_df, get_definition("arrival_version_history"), data_dir)


def test_reverting_to_earlier_values_creates_new_version(feed):
    messages = [
        make_feed_row(seq, 1, i94addr=state)
        for seq, state in enumerate("AAABBBBAAC", 1)
    ]
    history_df = build_version_history(
        feed(*messages, *messages[2:5]), block_messages=3
    )
    assert_rows(
        history_df.select("version", "from_seq", "to_seq", "arrival_state"),
        [(1, 1, 4, "A"), (2, 4, 8, "B"), (3, 8, 10, "A"), (4, 10, None, "C")],
    )


class TestCompaction:
    @pytest.fixture
    def table(self, spark, tmp_path) -> StoredTable:
        schema = schema_of(id="bigint", part="string")
        table = StoredTable(spark, str(tmp_path / "table"), schema, ("part",))
        partition_expr = (
            "CASE WHEN id = 0 THEN 'single' WHEN id % 10 > 0 THEN 'large' END AS part"
        )
        table.write_as_spread(
            spark.range(0, 200, numPartitions=5).selectExpr("id", partition_expr)
        )
        return table

    def test_only_fragmented_partitions_are_rewritten(self, table):
        rows = collect_sorted_rows(table.read())
        files_before = list_data_files(table.path)
        small, large, single = collect_sorted_rows(
            compact_table(table, rows_per_file=100)
        )
        assert (small, single) == ((None, 19, 5, 1), ("single", 1, 1, 1))
        assert large[:3] == ("large", 180, 5) and large[3] <= 2
        unchanged_files = files_before & list_data_files(table.path)
        assert [Path(path).parent.name for path in unchanged_files] == ["part=single"]
        assert_rows(table.read(), rows)

    @pytest.mark.parametrize("write", [2, 3])
    def test_crash_does_not_lose_or_duplicate_rows(self, table, write):
        rows = collect_sorted_rows(table.read())
        with crash_before_write(write):
            compact_table(table)
        assert_rows(table.read(), rows)
        assert {row.files_after for row in compact_table(table).collect()} == {1}
        assert_rows(table.read(), rows)


def test_airport_refresh_overwrites_all_regions(spark, awkward_dir, tmp_path):
    lake = ensure_lake_with_table(spark, awkward_dir, AIRPORT, str(tmp_path))
    snapshot_df = create_df(
        spark, AIRPORT_FIELDS, [{"ident": "NEW", "iso_country": "US"}]
    )
    report_df = refresh_airports(lake, snapshot_df)
    assert_rows(lake.read(AIRPORT), [("NEW", None, None, None, "NA", None, None)])
    assert_rows(report_df.filter("change != 'removed'"), [("NEW", "added", 0, 1)])


def test_demographics_refresh_preserves_other_state_partitions(
    spark, awkward_dir, tmp_path
):
    lake = ensure_lake_with_table(spark, awkward_dir, DEMOGRAPHICS, str(tmp_path))
    files_before = list_data_files(lake.path("demographics"))
    refreshed_rows = collect_sorted_rows(
        refresh_demographics_states(spark, awkward_dir, lake.root)
    )
    unchanged_files = files_before & list_data_files(lake.path("demographics"))
    assert [Path(path).parent.name for path in unchanged_files] == ["state_code=BB"]
    assert len({row[0] for row in refreshed_rows} - {None}) == len(refreshed_rows)
    assert list_data_files(lake.path("quarantine"))
    assert_rows(
        refresh_demographics_states(spark, awkward_dir, lake.root), refreshed_rows
    )
