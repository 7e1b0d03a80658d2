"""Tests for partitioned tables, versioned publishing and job idempotency."""

from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from sensorgrid import Dates, jobs
from sensorgrid.plans.facts.live import FACT_COLUMNS
from sensorgrid.plans.siting.summary import merge_history
from sensorgrid.runtime import (
    IterationCheckpointer,
    run_in_parallel,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    create_local_df,
)
from sensorgrid.sources.store import (
    REPARTITION_WRITES_SETTING,
    Store,
    read_latest_partition,
)
from tests.support import (
    assert_tables_equal,
    collect_multiset,
    temporary_conf,
    list_parquet_files,
    append_raw_file,
    link_tables,
    collect_rows,
    utc,
)

SCHEMA = "day date, key string, value int"
MON, TUE, WED = (date(2020, 11, day) for day in (2, 3, 4))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "out")


def test_replace_overwrites_only_partitions_in_input(spark, store):
    table = store.table("t", "day")
    table.replace(
        create_local_df(spark, [(MON, "a", 1), (TUE, "a", 2), (TUE, "b", 3)], SCHEMA)
    )
    new_rows = [(TUE, "c", 4), (None, "d", 5)]
    assert set(
        collect_rows(table.replace(create_local_df(spark, new_rows, SCHEMA)))
    ) == set(new_rows)
    assert set(collect_rows(table.read(SCHEMA))) == {(MON, "a", 1), *new_rows}
    assert table.dates() == [MON, TUE]


def test_replace_days_clears_target_partitions_without_input_rows(spark, store):
    table = store.table("t", "day")
    table.replace(create_local_df(spark, [(MON, "a", 1), (TUE, "a", 2)], SCHEMA))
    assert (
        table.replace_days(create_local_df(spark, [], SCHEMA), [TUE, WED]).count() == 0
    )
    assert (
        collect_rows(table.read(SCHEMA)) == [(MON, "a", 1)] and WED not in table.dates()
    )


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    with IterationCheckpointer() as checkpointer:
        first = checkpointer.store(spark.range(3))
        last = checkpointer.store(first.union(first))
        paths = [Path(urlparse(df.inputFiles()[0]).path) for df in (first, last)]
        assert [path.exists() for path in paths] == [False, True] and last.count() == 6
    assert not paths[1].exists()


def test_append_new_preserves_existing_rows_with_null_safe_key_matching(spark, store):
    table = store.table("t", "day")
    assert collect_rows(table.read(SCHEMA)) == []
    table.append_new(
        create_local_df(spark, [(MON, "a", 1), (MON, None, 2)], SCHEMA), ["key"]
    )
    table.append_new(create_local_df(spark, [], SCHEMA), ["key"])
    overlapping_df = create_local_df(
        spark, [(MON, "a", 9), (MON, None, 9), (TUE, "b", 3)], SCHEMA
    )
    table.append_new(overlapping_df, ["key"])
    assert sorted(collect_rows(table.read(SCHEMA).select("value"))) == [
        (1,),
        (2,),
        (3,),
    ]


def test_append_does_not_commit_orphaned_files_from_aborted_write(spark, store):
    table = store.table("t", "day")
    df = create_local_df(spark, [(MON, "a", 1)], SCHEMA)
    df.write.partitionBy("day").parquet(
        f"{table.path}/_temporary/0/task_0_0000_m_000000"
    )
    table.append_new(df, ["key"])
    assert collect_rows(table.read(SCHEMA)) == [(MON, "a", 1)]


def test_repartitioned_writes_produce_one_file_per_small_partition(spark, store):
    df = create_local_df(
        spark, [(MON, str(n), n) for n in range(40)], SCHEMA
    ).repartition(4)
    with temporary_conf(spark, {REPARTITION_WRITES_SETTING: "true"}):
        assert len(store.table("t", "day").replace(df).inputFiles()) == 1


def test_load_ignores_uncommitted_versions(spark, store):
    def abort_write(version_dir):
        Path(version_dir).mkdir()
        raise InterruptedError

    with pytest.raises(FileNotFoundError):
        store.load("p", "id bigint")
    store.publish("p", spark.range(1))
    with pytest.raises(InterruptedError):
        store.publish_with("p", abort_write)
    assert store.load("p", "id bigint").count() == 1
    store.publish("p", spark.range(3))
    assert store.load("p", "id bigint").count() == 3


def test_read_latest_partition_uses_first_replica_with_eligible_date(spark, store):
    replicas = [store.table(name, "day") for name in ("missing", "near", "far")]
    replicas[1].replace(create_local_df(spark, [(WED, "near", 1)], SCHEMA))
    replicas[2].replace(
        create_local_df(spark, [(MON, "far", 1), (WED, "far", 2)], SCHEMA)
    )
    assert collect_rows(read_latest_partition(replicas, SCHEMA, WED)) == [
        (WED, "near", 1)
    ]
    assert collect_rows(read_latest_partition(replicas, SCHEMA, TUE)) == [
        (MON, "far", 1)
    ]
    with pytest.raises(FileNotFoundError):
        read_latest_partition(replicas, SCHEMA, date(2020, 1, 1))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(9)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(1))
    with scratch_scope():
        (scoped_df,) = run_in_parallel(spark, lambda: materialize(spark.range(1)))
        assert exists_on_disk(scoped_df)
    assert (
        exists_on_disk(outer_df)
        and not exists_on_disk(scoped_df)
        and exists_on_disk(materialize(spark.range(1)))
    )


def test_existing_predictions_take_precedence_and_expire_after_168_hours(spark, store):
    def make_batch(preds, *timestamps):
        rows = [(utc(ts), 1, 1, preds) for ts in timestamps]
        return create_local_df(spark, rows, "ts timestamp, x int, y int, preds double")

    merge_history(
        store,
        make_batch(1.0, "2019-11-01 00:00", "2019-11-01 01:00", "2019-11-07 00:00"),
    )
    newer_batch = make_batch(2.0, "2019-11-07 00:00", "2019-11-08 00:00")
    expected = make_batch(1.0, "2019-11-01 01:00", "2019-11-07 00:00").union(
        make_batch(2.0, "2019-11-08")
    )
    for batch in (
        newer_batch,
        newer_batch,
        make_batch(3.0, "2019-11-01 00:00"),
        make_batch(3.0),
    ):
        assert_tables_equal(merge_history(store, batch), expected)


def test_daily_merges_purge_expired_hours_from_all_files(spark, store):
    def make_daily_batch(day_offset):
        hours = [
            utc("2019-11-01 07:00") + timedelta(day_offset, hours=hour)
            for hour in range(24)
        ]
        return create_local_df(
            spark, [(hour, 1, 1) for hour in hours], "ts timestamp, x int, y int"
        )

    for day_offset in range(9):
        merge_history(store, make_daily_batch(day_offset))
    with pytest.raises(PySparkException, match="stopped"):
        failing_df = make_daily_batch(9).where("raise_error('stopped') IS NULL")
        merge_history(
            store, failing_df, new_hours=[int(utc("2019-11-10 07:00").timestamp())]
        )
    files_before = list_parquet_files(store.root)
    merge_history(store, make_daily_batch(9))
    files_after = list_parquet_files(store.root)
    hours = sorted(
        ts
        for (ts,) in collect_rows(
            spark.read.parquet(*map(str, files_after)).select("ts")
        )
    )
    assert hours == [
        utc("2019-11-04 07:00") + timedelta(hours=hour) for hour in range(168)
    ]
    assert len({file.parent for file in files_after - files_before}) == 2
    merge_history(store, make_daily_batch(9))
    assert list_parquet_files(store.root) == files_after
    assert merge_history(store, make_daily_batch(13)).count() == 96
    assert spark.read.parquet(*map(str, list_parquet_files(store.root))).count() == 96


@pytest.mark.parametrize("months", [("10", "11", "10"), ("11", "10", "11")])
def test_incremental_monthly_wind_loads_match_full_load(spark, tmp_path, store, months):
    # Synthetic data: 23:30 station time on October 31 falls in November in daylight saving time.
    line_template = (
        "11111KAAA AAA2019{}07901/01/19 00:00:00 5-MIN KAAA 010000Z 17012KT 10SM"
    )
    times_by_month = {"10": ["10311200", "10312330"], "11": ["11010030", "11021200"]}
    station_line = "708604 11111 SOMEWHERE  +37.500 -122.000 +0001.0 20060101 20201102"
    for month, report_times in times_by_month.items():
        lines = [
            {
                "line_id": int(time),
                "file_name": month,
                "raw_line": line_template.format(time),
            }
            for time in report_times
        ]
        for input_dir in (tmp_path / month, tmp_path / "both"):
            append_raw_file(input_dir, "weather_lines", lines)
            append_raw_file(
                input_dir, "station_lines", [{"line_id": 1, "raw_line": station_line}]
            )
    for month in months:
        jobs.daily_weather(spark, str(tmp_path / month), store.root)
    full_load = jobs.daily_weather(spark, str(tmp_path / "both"))
    assert sorted(collect_multiset(full_load.select("local_date")).values()) == [
        1,
        1,
        2,
    ]
    assert_tables_equal(
        spark.read.parquet(store.path("wind")).select(full_load.columns), full_load
    )


def test_query_writes_only_requested_partitions_that_changed(
    spark, tiny_dir, tmp_path, store
):
    def run_query():
        date_range = Dates(date(2019, 11, 1), date(2019, 11, 2))
        return jobs.query_readings(
            spark, str(tmp_path), store.root, dates=date_range, hours=(0, 23)
        )

    archive = pq.read_table(Path(tiny_dir) / "sensor_readings.parquet")
    append_raw_file(tmp_path, "sensor_readings", archive)
    table_path = store.path("archive_by_local_date")
    initial_result = run_query().toArrow()
    initial_files = list_parquet_files(table_path)
    assert {file.parent.name[-5:] for file in initial_files} == {"11-01", "11-02"}
    input_files = {Path(urlparse(file).path) for file in run_query().inputFiles()}
    assert input_files == list_parquet_files(table_path) == initial_files

    duplicates = archive.filter(
        pc.equal(archive["entry_id"], initial_result["entry_id"][0])
    )
    append_raw_file(tmp_path, "sensor_readings", duplicates)
    assert run_query().count() == len(initial_result) + len(duplicates)
    rewritten_partitions = {
        file.parent.name for file in list_parquet_files(table_path) - initial_files
    }
    assert rewritten_partitions == {f"local_date={initial_result['local_date'][0]}"}


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("consolidate_registry", "registry"),
        ("daily_weather", "wind"),
        ("interpolate_monitors", "monitor_steps"),
        ("fuse_daily_facts", "facts"),
        ("curate_monthly_facts", "monthly_facts"),
    ],
)
def test_incremental_runs_match_full_run_and_are_idempotent(
    spark, tiny_dir, tiny_sql, store, job, table
):
    def run_job(dates):
        return getattr(jobs, job)(spark, tiny_dir, store.root, dates=dates).toArrow()

    october = Dates(last=date(2020, 10, 31))
    november = Dates(first=date(2020, 11, 1))
    first = run_job(october)
    second = run_job(november)
    assert first.num_rows and second.num_rows
    assert_tables_equal(run_job(october), first)
    combined_df = spark.createDataFrame(first).union(spark.createDataFrame(second))
    assert_tables_equal(combined_df, tiny_sql.result(job))
    assert (
        spark.read.parquet(store.path(table)).count()
        == first.num_rows + second.num_rows
    )


def test_training_table_supports_incremental_monthly_loads(
    spark, tiny_dir, tiny_sql, store
):
    for day in (date(2019, 11, 2), date(2019, 10, 30)):
        month_df = jobs.training_table(
            spark, tiny_dir, store.root, dates=Dates(day, day)
        )
    stored_df = spark.read.parquet(store.path("training_table")).select(
        month_df.columns
    )
    assert_tables_equal(stored_df, tiny_sql.result("training_table"))


@pytest.mark.parametrize("job", ["refresh_addresses", "ingest_monitors"])
def test_append_jobs_are_idempotent(spark, tiny_dir, tiny_sql, store, job):
    for _ in range(2):
        assert_tables_equal(
            getattr(jobs, job)(spark, tiny_dir, store.root), tiny_sql.result(job)
        )


def test_monthly_partitioning_returns_same_readings(spark, tiny_dir, tiny_sql):
    actual = jobs.query_readings(spark, tiny_dir, period="local_month")
    assert_tables_equal(actual, tiny_sql.result("query_readings"))


def test_days_without_weather_and_backfilled_days_share_the_fact_schema(
    spark, tiny_dir, tiny_sql, tmp_path, store
):
    data_dir = tmp_path / "data"
    append_raw_file(data_dir, "weather_lines", [])
    link_tables(tiny_dir, data_dir)
    facts = jobs.fuse_daily_facts(spark, str(data_dir), store.root)
    n_facts = tiny_sql.result("fuse_daily_facts").num_rows
    wind = facts.select(
        "wban_number", "wind_data", "gusts", "sys_maint_reqd", "wind_speed"
    )
    assert collect_multiset(wind) == {(None, False, False, False, None): n_facts}
    backfill_df = jobs.backfill_history(
        spark, str(data_dir), store.root, frozen_day=date(2020, 10, 31)
    )
    stored_df = spark.read.option("mergeSchema", "true").parquet(store.path("facts"))
    assert sorted(stored_df.columns) == sorted(FACT_COLUMNS)
    assert stored_df.count() == n_facts + backfill_df.count() > n_facts
