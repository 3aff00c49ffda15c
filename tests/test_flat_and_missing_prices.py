"""Flat, zero and missing prices and volumes, made up for the test; and tables stored as folders of part files."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tickerlake.operators import indicators, market, quality, risk, signals
from tickerlake.schemas import TABLES
from tickerlake.streaming.sources import table_stream

START = date(2024, 1, 1)


@pytest.fixture(scope="module")
def flat(spark):
    rows = [("AAA", START + timedelta(k), *([0.0 if k == 5 else 10.1] * 4), None if k == 30 else 100 - k % 3) for k in range(60)]
    return spark.createDataFrame(rows, "symbol string, time date, open double, high double, low double, close double, volume long")


def test_zero_close_gives_nulls_not_errors(flat):
    assert signals.sma_grid_search(flat).count() > 0
    assert indicators.volume_flow(flat).count() == 60
    assert risk.drawdown(flat.filter("time = '2024-01-06'")).first()["drawdown"] == 0


def test_flat_window_has_no_cci(flat):
    rows = indicators.cci_mad(flat).orderBy("time").collect()
    assert all(r["cci"] is None for r in rows[20:])


def test_volume_spike_needs_bars_not_volumes(flat):
    rows = {r["time"]: r["ratio"] for r in market.top_volume_spikes(flat).collect()}
    assert rows[START + timedelta(40)] == pytest.approx(100 * 99 / (sum(100 - k % 3 for k in range(21, 41) if k != 30) / 19))


def test_timestamps_have_no_extremes(spark):
    rows = quality.profile_table(spark.sql("select timestamp'2024-01-01' as at, date'2024-01-01' as day")).collect()
    assert sorted(str(r["min"]) for r in rows) == ["2024-01-01", "None"]


def test_stream_reads_files_and_folders(spark, tiny, scratch):
    ticks = spark.read.parquet(f"{tiny}/ticks.parquet")
    ticks.repartition(4).write.parquet(f"{scratch}/ticks.parquet")
    for k, root in enumerate((tiny, scratch)):
        query = table_stream(spark, root, "ticks", TABLES["ticks"]).writeStream.format("memory").queryName(f"replayed{k}").trigger(
            availableNow=True).option("checkpointLocation", f"{scratch}/state{k}").start()
        query.awaitTermination()
        assert spark.table(f"replayed{k}").count() == ticks.count()
