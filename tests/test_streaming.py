"""Tests for streaming crash recovery and late-arriving data."""

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    assert_results_equal,
    make_edit,
    unregister_tables,
    create_raw_trips_df,
    collect_sorted_rows,
    stopped_while_publishing,
    stopped_while_writing,
    make_trip,
)
from tripledger.plans.incremental import merge_batch
from tripledger.plans.refresh import publish, build_silver_rows
from tripledger.session import settings
from tripledger.sources.catalog import BATCH_COLUMN, Table
from tripledger.sources.datasets import SCHEMAS
from tripledger.streaming.corrections import seed_trips, start_corrections
from tripledger.streaming.departures import start_departures
from tripledger.streaming.feeds import BATCH_BYTES_SETTING, replay, read_parquet_stream
from tripledger.streaming.intake import start_cleaning, start_deduplication
from tripledger.streaming.runner import Runner
from tripledger.streaming.sessions import start_sessions
from tripledger.streaming.summary import start_summary


class CrashingRunner(Runner):
    """Runner that fails after writing a micro-batch but before committing it to the checkpoint."""

    def start(self, stream_df, process_batch, mode="append"):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped before the commit")

        return super().start(stream_df, process_and_fail, mode)


def stopped_while_journaling(view: Table):
    return stopped_while_writing(view.sibling("changes"))


@dataclass
class LandingZone:
    """A landing directory and the target table that a stream populates from it."""

    folder: Path
    target: Table
    dataset: str = "trips_raw"

    def deliver(self, *rows: dict) -> None:
        (self.folder / "files").mkdir(exist_ok=True)
        table = create_arrow_table(SCHEMAS[self.dataset], rows)
        pq.write_table(table, self.folder / "files" / f"{uuid4().hex}.parquet")

    def drain(self, start_query, runner_factory: type[Runner] = Runner) -> None:
        stream_df = read_parquet_stream(
            self.target.spark,
            str(self.folder / "files"),
            self.dataset,
            files_per_batch=1,
        )
        query = start_query(
            stream_df, self.target, runner_factory(str(self.folder / "progress"))
        )
        assert query.awaitTermination(300)

    def drain_with_stops(
        self, start_query, inject_write_failure=stopped_while_writing
    ) -> None:
        """Fail mid-write, fail before the commit, then finish, simulating a restart between runs."""
        with inject_write_failure(self.target):
            self.drain(start_query)
        unregister_tables(self.target)
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            self.drain(start_query, CrashingRunner)
        unregister_tables(self.target)
        self.drain(start_query)

    def stored(self, *columns: str) -> list[tuple]:
        return collect_sorted_rows(self.target.read().select(*columns))


@pytest.fixture
def landing(tmp_path, workspace) -> LandingZone:
    return LandingZone(tmp_path, workspace.table("kept"))


@pytest.mark.parametrize("files", [1, 8])
def test_replay_emits_each_row_once_across_batches(
    spark, awkward_trips, tmp_path, files
):
    awkward_trips.repartition(files).write.parquet(str(tmp_path / "trips_raw.parquet"))
    batch_sizes = []
    with replay(spark, str(tmp_path), "trips_raw") as stream_df:
        runner = Runner(str(tmp_path / "progress"))
        runner.start(
            stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
        ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == awkward_trips.count()


def test_late_trip_updates_daily_summary_exactly_once(spark, landing):
    initial_trips = [
        make_trip(),
        make_trip(data_inicio=None),
        make_trip(data_inicio="06-30-2025 8:00"),
    ]
    late_trips = [
        make_trip(distancia="3"),
        make_trip(data_inicio=""),
        make_trip(data_inicio="01-01-2000 0:00"),
    ]
    landing.deliver(*initial_trips)
    landing.drain(start_summary)
    landing.deliver(*late_trips)
    landing.drain_with_stops(start_summary, stopped_while_publishing)
    assert_results_equal(
        landing.target.read(),
        build_silver_rows(create_raw_trips_df(spark, *initial_trips, *late_trips)),
    )


def test_each_row_is_accepted_or_quarantined_exactly_once(landing):
    landing.deliver(make_trip(), make_trip(trip_id=2, distancia=""))
    landing.drain(start_cleaning)
    landing.deliver(
        make_trip(),
        make_trip(trip_id=3, distancia=None),
        make_trip(trip_id=4, data_inicio=" 9:15"),
    )
    landing.drain_with_stops(start_cleaning)
    assert landing.stored("trip_id") == [(1,), (1,), (3,)]
    quarantine_df = landing.target.sibling("quarantine").read()
    assert collect_sorted_rows(
        quarantine_df.select("trip_id", "data_inicio", "distancia")
    ) == [
        (2, "05-06-2024 9:15", ""),
        (4, " 9:15", "10"),
    ]


def test_deduplication_drops_resent_records_and_keeps_updated_records(landing):
    landing.deliver(make_trip(), make_trip(), make_trip(proposito=None))
    landing.drain(start_deduplication)
    landing.deliver(
        make_trip(upload_id=9),
        make_trip(proposito=None),
        make_trip(proposito=""),
        make_trip(trip_id=2),
    )
    landing.drain_with_stops(start_deduplication)
    expected = [(1, None), (1, ""), (1, "Reunião"), (2, "Reunião")]
    assert landing.stored("trip_id", "proposito") == expected


def test_deduplication_uses_partial_aggregation_before_shuffle(landing, capsys):
    landing.deliver(*[make_trip()] * 100)

    def start_and_explain(*args):
        query = start_deduplication(*args)
        query.awaitTermination()
        query.explain()
        return query

    landing.drain(start_and_explain)
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan


def test_departure_is_counted_once_per_sliding_window(landing):
    landing.deliver(make_trip(data_inicio="05-31-2024 23:59"))
    landing.drain(start_departures)
    landing.deliver(
        make_trip(data_inicio="06-01-2024 0:00", categoria=None, distancia=None)
    )
    landing.drain_with_stops(start_departures, stopped_while_journaling)
    assert landing.stored(
        "window_start", "trips", "business_trips", "total_distance"
    ) == [
        (datetime(2024, 5, 31, 23, 0), 1, 1, Decimal(10)),
        (datetime(2024, 5, 31, 23, 30), 2, 1, Decimal(10)),
        (datetime(2024, 6, 1, 0, 0), 1, 0, None),
    ]


def test_late_trip_merges_sessions_across_month_boundary(landing):
    start_times = [
        "05-31-2024 22:00",
        "06-01-2024 4:00",
        "07-01-2024 0:00",
        "07-01-2024 3:01",
    ]
    landing.deliver(*(make_trip(data_inicio=start_time) for start_time in start_times))
    landing.drain(start_sessions)
    assert landing.target.read().count() == 4

    landing.deliver(make_trip(data_inicio="06-01-2024 1:00"))
    landing.drain_with_stops(start_sessions, stopped_while_journaling)
    assert landing.stored("first_start", "last_start", "trips") == [
        (datetime(2024, 5, 31, 22), datetime(2024, 6, 1, 4), 3),
        (datetime(2024, 7, 1), datetime(2024, 7, 1), 1),
        (datetime(2024, 7, 1, 3, 1), datetime(2024, 7, 1, 3, 1), 1),
    ]


def test_session_can_span_multiple_periods(landing):
    start_sessions_by_day = partial(start_sessions, period="day")
    start_times = [
        f"05-0{day}-2024 {hour}:00" for day in (1, 2, 3, 4) for hour in range(0, 24, 3)
    ]
    for batch_start_times in (start_times[:20] + start_times[21:], start_times[20:21]):
        landing.deliver(
            *(make_trip(data_inicio=start_time) for start_time in batch_start_times)
        )
        landing.drain(start_sessions_by_day)
    assert landing.stored("trips", "first_start") == [(32, datetime(2024, 5, 1))]
    with pytest.raises(ValueError, match="stored by day, not by month"):
        landing.drain(start_sessions)


def test_edits_recompute_max_distance_and_remove_empty_days(spark, landing):
    landing.dataset = "trip_edits"
    longest_trip = make_trip(trip_id=2, distancia="99")
    only_trip_of_day = make_trip(trip_id=3, data_inicio="01-01-2024 0:00")
    publish(
        create_raw_trips_df(spark, make_trip(data_inicio="01-01-1999 0:00")),
        landing.target,
    )

    def seed_and_start(edits_df, silver, runner):
        seed_trips(
            create_raw_trips_df(
                spark, make_trip(), make_trip(), longest_trip, only_trip_of_day
            ),
            silver,
        )
        return start_corrections(edits_df, silver, runner)

    landing.deliver(make_edit(20, 2, hour=9, kind="delete"))
    landing.drain(seed_and_start)
    null_date_edit = make_edit(22, 3, hour=9, data_inicio=None)
    landing.deliver(
        make_edit(20, 2, hour=9, kind="delete"),
        make_edit(21, 2, hour=8, distancia="98"),
        null_date_edit,
    )
    landing.drain_with_stops(seed_and_start, stopped_while_publishing)

    assert_results_equal(
        landing.target.read(),
        build_silver_rows(create_raw_trips_df(spark, make_trip(), null_date_edit)),
    )
    current_trips_df = landing.target.sibling("current_trips").read()
    assert collect_sorted_rows(current_trips_df.select("trip_id", "edit_id")) == [
        (1, None),
        (3, 22),
    ]


def test_replay_uses_more_batches_with_lower_byte_limit(spark, awkward_trips, tmp_path):
    awkward_trips.repartition(8).write.parquet(str(tmp_path / "trips_raw.parquet"))
    batch_sizes = []
    with settings(spark, {BATCH_BYTES_SETTING: "1"}), replay(
        spark, str(tmp_path), "trips_raw"
    ) as stream_df:
        runner = Runner(str(tmp_path / "progress"))
        runner.start(
            stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count())
        ).awaitTermination()
    assert len(batch_sizes) == 8 and sum(batch_sizes) == awkward_trips.count()


def test_counts_accumulate_across_refresh_stream_and_merge(spark, landing):
    publish(create_raw_trips_df(spark, *[make_trip()] * 5), landing.target)
    landing.deliver(make_trip())
    landing.drain(start_summary)
    merge_batch(create_raw_trips_df(spark, make_trip()), 0, landing.target)
    assert landing.stored("qt_corr") == [(7,)]


@pytest.mark.parametrize(
    ("start", "rows"),
    [
        (start_summary, 2),
        (start_cleaning, 2),
        (start_deduplication, 2),
        (start_departures, 4),
        (start_sessions, 2),
    ],
)
def test_streams_handle_min_and_max_timestamps(landing, start, rows):
    landing.deliver(
        make_trip(data_inicio="01-01-0001 0:00"),
        make_trip(data_inicio="12-31-9999 23:59"),
    )
    landing.drain(start)
    assert landing.target.read().count() == rows


def test_edits_can_move_trips_to_min_and_max_dates(spark, landing):
    landing.dataset = "trip_edits"
    seed_trips(
        create_raw_trips_df(spark, make_trip(), make_trip(trip_id=2)), landing.target
    )
    for n, start_time in enumerate(["01-01-0001 0:00", "12-31-9999 23:59"], start=1):
        landing.deliver(make_edit(n, n, hour=9, data_inicio=start_time))
    landing.drain(start_corrections, partial(Runner, compact_every=1))
    assert landing.stored("dt_refe", "qt_corr") == [
        (datetime.min.date(), 1),
        (datetime.max.date(), 1),
    ]


@pytest.mark.parametrize("start", [start_departures, start_sessions])
def test_late_trip_only_appends_files_and_compaction_preserves_rows(landing, start):
    changelog = landing.target.sibling("changes")
    start_times = [f"0{month}-06-2024 9:15" for month in range(1, 7)]
    landing.deliver(
        *(
            make_trip(rider_id=rider_id, data_inicio=start_time)
            for rider_id in (1, 2)
            for start_time in start_times
        )
    )
    landing.drain(start)
    initial_files = set(changelog.read().inputFiles())
    landing.deliver(make_trip())
    landing.drain(start)
    assert initial_files < set(changelog.read().inputFiles())
    assert changelog.read().filter(f"{BATCH_COLUMN} = 1").count() == 2

    rows_before_compaction = collect_sorted_rows(landing.target.read())
    landing.deliver(make_trip(data_inicio=None))
    landing.drain(start, partial(Runner, compact_every=1))
    assert collect_sorted_rows(
        landing.target.read()
    ) == rows_before_compaction and changelog.read().count() == len(
        rows_before_compaction
    )
