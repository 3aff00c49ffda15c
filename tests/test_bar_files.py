"""How bar tables are split into files. The bars are made up for the test."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tickerlake.sources.bars import BAR_COLUMNS, write_bars
from tickerlake.sources.tables import read_bars


def test_a_year_is_shared_among_tasks_in_order(spark, scratch):
    rows = [(f"S{s:02}", date(2023, 12, 1) + timedelta(k), 1.0, 2.0, 0.5, 1.0 + s, k) for k in range(60) for s in range(40)]
    bars = spark.createDataFrame(rows, "symbol string, time date, open double, high double, low double, close double, volume long")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for _ in range(2):
            write_bars(bars, f"{scratch}/bars")
            files = list(Path(scratch, "bars", "year=2024").glob("*.parquet"))
            assert len(files) > 2
            for file in files:
                keys = [(r["symbol"], r["time"]) for r in pq.ParquetFile(file).read(["symbol", "time"]).to_pylist()]
                assert keys == sorted(keys)
            assert sorted(map(tuple, read_bars(spark, f"{scratch}/bars").select(*BAR_COLUMNS).collect())) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
