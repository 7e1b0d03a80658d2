"""Tests for the command-line interface."""

from functools import wraps

import pytest

from sensorgrid import Box, jobs
from sensorgrid.cli import main
from sensorgrid.sources.store import Store
from tests.support import collect_rows


def test_passes_region_arguments_to_job(spark, tiny_dir, tmp_path):
    box = ["37.701933", "38.008050", "-122.536985", "-122.186437"]
    main(
        [
            "build_grid",
            tiny_dir,
            "--out",
            str(tmp_path),
            "--box",
            *box,
            "--cell-m",
            "4000",
        ]
    )
    assert Store(spark, tmp_path).load("grid", "x int, y int", "csv").count() == 10 * 11


def test_publishes_report_under_job_name(spark, tiny_dir, tmp_path, capsys):
    main(
        ["fact_completeness", tiny_dir, "--out", str(tmp_path), "--first", "2020-11-01"]
    )
    assert "null_share" in capsys.readouterr().out
    dates_df = (
        Store(spark, tmp_path).load("fact_completeness", "local_date date").distinct()
    )
    assert [str(day) for (day,) in collect_rows(dates_df)] == ["2020-11-01"]


def test_passes_box_and_hours_to_query_job(spark, monkeypatch):
    @wraps(jobs.query_facts)
    def fake_query_facts(*_, **kwargs):
        captured_kwargs.update(kwargs)
        return spark.range(0)

    captured_kwargs = {}
    monkeypatch.setattr(jobs, "query_facts", fake_query_facts)
    main("query_facts data --grain daily --box 1 2 3 4 --hours 6 9".split())
    assert captured_kwargs == {
        "grain": "daily",
        "box": Box(1, 2, 3, 4),
        "hours": (6, 9),
    }


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["key_audit", "data", "--first", "2020-11-01"], "key_audit takes no dates"),
        (
            ["query_readings", "data", "--first", "2020-11-02", "--last", "2020-11-01"],
            "is after",
        ),
    ],
)
def test_rejects_invalid_arguments(arguments, message, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err
