"""Verify that every job with a reference SQL query returns the same result as that query."""

import pytest

from sensorgrid import jobs, plain_sql
from tests.damage import write_corrupted_copy
from tests.support import ReferenceSql, assert_tables_equal, prefetch_job_results

JOBS_WITH_SQL = [job for job in jobs.__all__ if plain_sql.exists(job)]

# Together, these jobs cover every operator code path for tables too large to broadcast.
SHUFFLE_TEST_JOBS = [
    *(
        "refresh_addresses",
        "curate_monthly_facts",
        "training_table",
        "scoring_features",
    ),
    *(
        "asof_weather",
        "top_sites",
        "sensors_within_radius",
        "sensors_in_areas",
        "raster_patches",
    ),
    *("latest_registry", "calendar_features", "hourly_coverage", "stream_registry"),
]


@pytest.fixture(scope="module")
def results(request, spark, small_dir):
    yield from prefetch_job_results(
        request, lambda job: getattr(jobs, job)(spark, small_dir).toArrow()
    )


@pytest.fixture(scope="module")
def damaged_dir(tiny_dir, tmp_path_factory):
    corrupted_dir = tmp_path_factory.mktemp("damaged")
    write_corrupted_copy(tiny_dir, corrupted_dir, seed=1)
    return str(corrupted_dir)


@pytest.fixture(scope="module")
def damaged_sql(damaged_dir):
    return ReferenceSql(damaged_dir)


@pytest.fixture(scope="module")
def damaged_results(request, spark, damaged_dir):
    yield from prefetch_job_results(
        request, lambda job: getattr(jobs, job)(spark, damaged_dir).toArrow()
    )


@pytest.fixture(scope="module")
def shuffled_results(request, shuffling_spark, tiny_dir):
    def run_job(job):
        return getattr(jobs, job)(shuffling_spark, tiny_dir).toArrow()

    yield from prefetch_job_results(request, run_job)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(job, results, small_sql):
    expected = small_sql.result(job)
    assert expected.num_rows
    assert_tables_equal(results[job].result(), expected)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql_on_corrupted_tables(
    job, damaged_results, damaged_sql
):
    assert_tables_equal(damaged_results[job].result(), damaged_sql.result(job))


def test_sql_statement_depends_only_on_raw_tables(tiny_sql):
    assert plain_sql.inputs("SELECT * FROM split_readings") == [
        "clean_readings",
        "split_readings",
    ]
    actual = tiny_sql.connection.sql(
        plain_sql.load_statement("training_extract")
    ).to_arrow_table()
    assert_tables_equal(actual, tiny_sql.result("training_extract"))
