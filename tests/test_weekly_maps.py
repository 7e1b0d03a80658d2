"""Check streaming weekly maps against reference averages computed from all predictions."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from sensorgrid.runtime import create_local_df
from sensorgrid.sources.store import Store
from sensorgrid.streaming.weekly_maps import (
    LANDED_PREDICTIONS_SCHEMA,
    STREAMED_HISTORY_TABLE,
    maintain_weekly_maps,
    get_landed_predictions_table,
)
from tests.support import collect_rows, fail_after_next_write, utc

START, WEEK = utc("2019-11-01"), timedelta(days=7)
CELLS = ((1, 1), (1, 4), (40, 1))


def make_predictions(days, hours=(0, 23), cells=CELLS):
    timestamps = [START + timedelta(day, hours=hour) for day in days for hour in hours]
    return [
        (t, x, y, t.day * y + t.hour / 7, (t.day + y) % 4)
        for t in timestamps
        for x, y in cells
    ]


def expected_maps(predictions):
    maps = {}
    for day in range(1, (max(predictions)[0] - START).days + 2):
        end, cell_stats = START + timedelta(day), {}
        for cell in CELLS:
            window_rows = [
                row
                for row in predictions
                if row[1:3] == cell and end - WEEK <= row[0] < end
            ]
            if window_rows:
                hourly_values = [
                    (preds, n, 1 / (n + 1)) for *_, preds, n in window_rows
                ]
                cell_stats[cell] = len(window_rows), *np.mean(hourly_values, axis=0)
        for cell, stats in cell_stats.items():
            neighbors = [
                (math.dist(cell, other), cell_stats[other][2]) for other in cell_stats
            ]
            maps[end, *cell] = pytest.approx(
                (*stats, sum(n / (1 + d) for d, n in neighbors if d < 6))
            )
    return maps


def test_maps_are_correct_and_state_is_bounded_with_gaps_duplicates_late_data_and_restart(
    spark, tmp_path, reported
):
    def append_predictions(rows):
        landed_rows.update(rows)
        dated_df = create_local_df(
            spark, [(*row, row[0].date()) for row in rows], LANDED_PREDICTIONS_SCHEMA
        )
        get_landed_predictions_table(store).append(dated_df.coalesce(1))

    def run_and_verify():
        maps = {row[:3]: row[3:] for row in collect_rows(maintain_weekly_maps(store))}
        assert maps == expected_maps(landed_rows)
        history_df = spark.read.parquet(store.path(STREAMED_HISTORY_TABLE)).drop(
            "weekday"
        )
        latest_week_rows = [
            row for row in landed_rows if row[0] > max(landed_rows)[0] - WEEK
        ]
        assert sorted(collect_rows(history_df)) == sorted(latest_week_rows)
        state_df = spark.read.format("statestore").load(
            store.path("weekly_maps.progress")
        )
        assert 0 < state_df.count() <= 2 * len(CELLS)

    store, landed_rows = Store(spark, tmp_path), set()
    assert maintain_weekly_maps(store).count() == 0
    append_predictions(make_predictions(range(2, 22)))
    run_and_verify()

    append_predictions(make_predictions([0, 15, 21], hours=(0, 5), cells=CELLS[:1]))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_next_write(patch)
        maintain_weekly_maps(store)
    append_predictions(make_predictions([25], cells=CELLS[1:]) * 2)
    run_and_verify()
