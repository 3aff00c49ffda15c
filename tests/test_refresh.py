"""The incremental refresh on a small built bar table."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

from tickerlake.plans.ingest import bars_incremental_refresh
from tickerlake.schemas import BARS, LISTING

NAN = float("nan")


def test_values_are_kept_but_a_missing_close_is_null(spark, tmp_path):
    old, new = datetime(2025, 7, 1, tzinfo=timezone.utc), datetime(2025, 7, 4, tzinfo=timezone.utc)
    bars = [("AAA", date(2025, 6, 20), NAN, 3.0, 1.0, NAN, 5, old), ("AAA", date(2025, 6, 30), 1.0, 1.0, 1.0, 1.0, 5, old),
            ("AAA", date(2025, 6, 30), 2.0, NAN, 2.0, 2.0, 6, new), ("AAA", date(2025, 6, 20), 9.0, 9.0, 9.0, 9.0, 9, new),
            ("OUT1", date(2025, 7, 2), 1.0, 1.0, 1.0, 1.0, 1, new)]
    spark.createDataFrame(bars, BARS).write.parquet(f"{tmp_path}/bars.parquet")
    spark.createDataFrame([("AAA", "hose", "Stock", None, None, None, None)], LISTING).write.parquet(f"{tmp_path}/listing.parquet")
    rows = {r.time: r for r in bars_incremental_refresh(spark, str(tmp_path)).collect()}
    assert set(rows) == {date(2025, 6, 20), date(2025, 6, 30)}
    kept, replaced = rows[date(2025, 6, 20)], rows[date(2025, 6, 30)]
    assert math.isnan(kept.open) and kept.close is None and kept.volume == 5
    assert replaced.open == 2.0 and math.isnan(replaced.high) and replaced.volume == 6
