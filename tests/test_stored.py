"""Test that stored tables commit each batch exactly once despite crashes and replays."""

import datetime
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from loadtally.functions.times import DAY_MS
from loadtally.ingest.upsert import UpsertTable
from loadtally.metrics.daily_totals import DailyHostTotals
from loadtally.metrics.registry import MetricsRegistry
from loadtally.sources import stored
from loadtally.sources.stored import BatchTable, DeduplicatedTable, MergeTable
from loadtally.sources.workspace import names_in, get_shared_folder
from tests.builders import table, task_events
from tests.compare import to_sorted_rows


def die(*arguments):
    raise OSError("planted for the test")


def test_append_is_idempotent_with_special_characters_in_batch_name_and_path(
    spark, tmp_path
):
    batch_table = BatchTable(spark, str(tmp_path / "odd, folder"), "id bigint")
    assert batch_table.read().count() == 0
    assert batch_table.append("a/b: c,-%", spark.range(2)) and not batch_table.append(
        "a/b: c,-%", spark.range(9)
    )
    assert batch_table.batches() == ["a/b: c,-%"] and batch_table.read().count() == 2


def test_rows_without_commit_marker_are_not_visible(spark, tmp_path, monkeypatch):
    batch_table = BatchTable(spark, str(tmp_path), "id bigint")
    batch_table.append("first", spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stored, "create_marker", die)
        batch_table.replace("second", spark.range(5))
    assert batch_table.read().count() == 2
    assert (
        batch_table.replace("second", spark.range(5))
        and batch_table.read().count() == 5
    )


def create_totals_table(spark, folder, fan_in):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return MergeTable(spark, str(folder), "id bigint, n bigint", sum_by_id, fan_in)


def create_unit_counts_df(spark, num_rows):
    return spark.range(num_rows).withColumn("n", lit(1).cast("bigint"))


def get_input_dirs(stored_table):
    return {file.rpartition("/")[0] for file in stored_table.read().inputFiles()}


def test_compacts_recent_batches_without_rewriting_older_ones(spark, tmp_path):
    totals = create_totals_table(spark, tmp_path, fan_in=3)
    for num_rows in range(1, 6):
        totals.merge(str(num_rows), create_unit_counts_df(spark, num_rows))
    assert to_sorted_rows(totals.read()) == [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)]
    assert len(totals.superseded_folders()) == 3
    assert not any(
        folder in file
        for folder in totals.superseded_folders()
        for file in totals.read().inputFiles()
    )
    assert not totals.merge("1", create_unit_counts_df(spark, 1))

    first_compacted_dir = min(get_input_dirs(totals))
    totals.merge("6", create_unit_counts_df(spark, 1))
    assert len(get_input_dirs(totals)) == 2 and first_compacted_dir in get_input_dirs(
        totals
    )
    assert to_sorted_rows(totals.read())[0] == (0, 6) and totals.batches() == list(
        "123456"
    )


def test_in_flight_batch_survives_concurrent_compaction(spark, tmp_path):
    slow_writer = create_totals_table(spark, tmp_path, fan_in=2)
    fast_writer = create_totals_table(spark, tmp_path, fan_in=2)

    def trigger_compaction():
        for name in "ab":
            fast_writer.merge(name, create_unit_counts_df(spark, 1))
        assert len(get_input_dirs(fast_writer)) == 1

    slow_writer.append(
        "slow", create_unit_counts_df(spark, 2), check=trigger_compaction
    )
    assert to_sorted_rows(fast_writer.read()) == [(0, 3), (1, 1)]
    fast_writer.merge("c", create_unit_counts_df(spark, 1))
    assert (
        to_sorted_rows(slow_writer.read()) == [(0, 4), (1, 1)]
        and len(get_input_dirs(slow_writer)) == 1
    )


@pytest.mark.parametrize("fan_in", [2, 3, 10])
@pytest.mark.parametrize("seed", range(5))
def test_out_of_order_commit_markers_do_not_lose_or_duplicate_batches(
    monkeypatch, fan_in, seed
):
    # Fake files and tables with lists, and randomly delay commit markers to simulate concurrent writers.
    rng = random.Random(seed)
    markers = []
    delayed = []
    files = {}

    def make_fake_df(values):
        return SimpleNamespace(
            values=values,
            write=SimpleNamespace(parquet=lambda path: files.update({path: values})),
        )

    def create_marker(spark, path):
        (delayed if markers and rng.random() < 0.3 else markers).append(
            path.rpartition("/")[2]
        )

    monkeypatch.setattr(stored, "names_in", lambda spark, folder: markers)
    monkeypatch.setattr(stored, "create_marker", create_marker)
    monkeypatch.setattr(
        stored, "stored_bytes", lambda spark, folder: len(files[folder])
    )
    monkeypatch.setattr(
        stored,
        "Turns",
        lambda *_: SimpleNamespace(missed=lambda: True, take=lambda: None),
    )
    merge_table = MergeTable(None, "table", "", lambda df: df, fan_in)
    merge_table._read = lambda commits: make_fake_df(
        [value for commit in commits for value in files[commit.folder]]
    )
    for batch in map(str, range(120)):
        merge_table.merge(batch, make_fake_df([batch]))
        while delayed and rng.random() < 0.4:
            markers.append(delayed.pop(rng.randrange(len(delayed))))
        assert sorted(merge_table.read().values) == sorted(merge_table.batches())


def test_deduplicates_within_and_across_batches(spark, tmp_path):
    dedup_table = DeduplicatedTable(
        spark, str(tmp_path), "id bigint", ["id"], clustered_by="id"
    )
    for start, end in ((-5, 0), (10, 15), (-1, 11), (-5, 0), (0, 0), (14, 16)):
        dedup_table.add(spark.range(start, end).union(spark.range(start, end)))
    assert sorted(row.id for row in dedup_table.read().collect()) == list(range(-5, 16))


@pytest.mark.parametrize("fold_every", [1, 2, 10])
def test_registry_applies_updates_exactly_once_regardless_of_batching(
    spark, tmp_path, fold_every
):
    increment = ("a", 1, "counter", "k", 5, 10)
    next_increment = ("a", 2, "counter", "k", 7, 20)
    latest_gauge = ("a", 4, "gauge", "k", 1, 30)
    earlier_gauge = ("a", 3, "gauge", "k", 99, 40)
    for batch in (
        [increment, increment, latest_gauge],
        [increment, next_increment, ("a", 5, "timer", "k", 1, 50)],
        [earlier_gauge],
    ):
        MetricsRegistry(spark, str(tmp_path), fold_every=fold_every).apply(
            table(spark, "metric_updates", batch)
        )
    assert to_sorted_rows(MetricsRegistry(spark, str(tmp_path)).read()) == [
        ("custom_metrics", "a", "counter", "k", 12, 2, 20),
        ("custom_metrics", "a", "gauge", "k", 1, 2, 40),
    ]


def test_registry_recovers_from_crash_between_journal_and_entries_writes(
    spark, tmp_path
):
    updates_df = table(spark, "metric_updates", [("a", 1, "counter", "k", 5, 10)])
    failing_registry = MetricsRegistry(spark, str(tmp_path), fold_every=1)
    failing_registry.entries.merge = die
    with pytest.raises(OSError):
        failing_registry.apply(updates_df)
    restarted_registry = MetricsRegistry(spark, str(tmp_path))
    restarted_registry.apply(updates_df)
    assert to_sorted_rows(restarted_registry.read().select("value", "updates")) == [
        (5, 1)
    ]


def test_late_event_updates_totals_for_its_finish_date(spark, tmp_path):
    events_df = task_events(
        spark, [{"bytes_read": 1}, {"received_ms": 2 * DAY_MS, "reason": "TaskKilled"}]
    )
    first_day = datetime.date(1970, 1, 1)
    third_day = datetime.date(1970, 1, 3)
    assert DailyHostTotals(spark, str(tmp_path)).catch_up(
        events_df, before=third_day
    ) == [first_day]
    totals = DailyHostTotals(spark, str(tmp_path))
    assert (
        totals.catch_up(events_df) == [third_day] and totals.catch_up(events_df) == []
    )
    assert to_sorted_rows(totals.read()) == [
        (first_day, "w1", 1, 0, 1, 1, None, None, None)
    ]


@pytest.mark.parametrize(
    "offers",
    [
        ["event_id < 6", "true"],
        ["event_id < 6", "event_id >= 6"],
        ["event_id >= 8", "event_id < 4", "event_id BETWEEN 4 AND 7"],
        ["event_id % 2 = 1", "event_id < 7", "event_id > 2", "true"],
    ],
)
def test_partial_and_out_of_order_days_match_single_batch_totals(
    spark, tmp_path, offers
):
    events_df = task_events(
        spark, [{"received_ms": n * DAY_MS // 4, "bytes_read": 2**n} for n in range(12)]
    )
    events_df = events_df.union(events_df.filter("event_id = 0"))
    for predicate in offers:
        DailyHostTotals(spark, str(tmp_path)).catch_up(events_df.filter(predicate))
    assert to_sorted_rows(
        DailyHostTotals(spark, str(tmp_path)).read().select("successes", "bytes_read")
    ) == [(13, 2**12)]


def test_daily_totals_recover_from_crash_between_days(spark, tmp_path):
    events_df = task_events(spark, [{}, {"received_ms": DAY_MS}])
    failing_totals = DailyHostTotals(spark, str(tmp_path))
    failing_totals.table._compact = die
    with pytest.raises(OSError):
        failing_totals.catch_up(events_df)
    restarted_totals = DailyHostTotals(spark, str(tmp_path))
    restarted_totals.catch_up(events_df.limit(0))
    assert restarted_totals.read().first().successes == 2


def test_markers_are_relisted_only_after_another_writer_commits(
    spark, tmp_path, monkeypatch
):
    writer = create_totals_table(spark, tmp_path, fan_in=3)
    other_writer = create_totals_table(spark, tmp_path, fan_in=3)
    listings = []
    monkeypatch.setattr(
        stored,
        "names_in",
        lambda spark, folder: listings.append(folder) or names_in(spark, folder),
    )
    assert (
        all(writer.merge(name, create_unit_counts_df(spark, 1)) for name in "abcd")
        and len(listings) == 1
    )
    assert (
        other_writer.merge("e", create_unit_counts_df(spark, 1))
        and not writer.merge("e", create_unit_counts_df(spark, 1))
        and len(listings) == 3
    )
    assert to_sorted_rows(writer.read()) == [(0, 5)]


def test_deduplicating_old_row_reads_only_overlapping_commits(spark, tmp_path):
    dedup_table = DeduplicatedTable(
        spark, str(tmp_path), "id bigint", ["id"], clustered_by="id", width=10
    )
    scanned_commits = []
    original_read = dedup_table._read
    dedup_table._read = lambda commits: scanned_commits.append(
        [commit.number for commit in commits]
    ) or original_read(commits)
    for batch in range(5):
        dedup_table.add(spark.range(100 * batch, 100 * batch + 100))
    dedup_table.add(spark.range(500, 600).union(spark.range(3, 4)))
    dedup_table.add(spark.range(250, 251))
    assert scanned_commits == [[0], [2]] and dedup_table.read().count() == 600


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_small_upserts_do_not_shuffle_or_rewrite_base_data(spark, tmp_path):
    def make_versioned_df(num_rows, version):
        return spark.range(num_rows).selectExpr(
            "id", f"{version} AS version", "sha2(string(id), 256) AS payload"
        )

    upsert = UpsertTable(
        spark, str(tmp_path), make_versioned_df(0, 0).schema, "id", ["version"]
    )
    upsert.records.fan_in = 3
    upsert(make_versioned_df(100_000, 0))
    (base_dir,), shuffle_bytes_before = get_input_dirs(
        upsert.records
    ), get_shuffle_write_bytes(spark)
    for version in range(1, 5):
        upsert(make_versioned_df(2, version))
    assert to_sorted_rows(
        upsert.records.read().groupBy("version").agg(count("payload"))
    ) == [(0, 99_998), (4, 2)]
    assert 0 < get_shuffle_write_bytes(spark) - shuffle_bytes_before < 100_000
    assert (
        base_dir in get_input_dirs(upsert.records)
        and upsert.records.superseded_folders()
    )


def test_shared_folder_must_be_configured_on_cluster():
    def make_fake_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session({}))
