"""Restated and replayed bars on small built fetches, with runs that stop and start again."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from tickerlake.operators.restatements import rebased_history, rescaled_symbols
from tickerlake.plans import restatements

BARS = "symbol string, time date, open double, high double, low double, close double, volume long, fetched_at timestamp"
NAN = float("nan")


def fetch(symbol: str, week: int, closes: dict[int, float | None]) -> list[tuple]:
    at = datetime(2024, 3, 1, 1, tzinfo=timezone.utc) + timedelta(weeks=week)
    return [(symbol, date(2024, 1, 1) + timedelta(days=n), c, c, c, c, 100 + n, at) for n, c in closes.items()]


FETCHES = [
    *fetch("AAA", 0, {1: 100.0, 2: 110.0, 3: 120.0}), *fetch("AAA", 1, {2: 55.0, 3: 60.0, 4: 61.0}), *fetch("AAA", 1, {2: 55.0}),
    *fetch("AAA", 2, {4: 30.5, 5: 31.0}),
    # No shared session with a close above 0 in both fetches, then a gap in a week the symbol was not fetched.
    *fetch("BBB", 0, {1: 10.0, 2: NAN, 3: 0.0}), *fetch("BBB", 1, {2: 5.0, 3: 5.0}), *fetch("BBB", 3, {3: 10.0, 4: None}),
]


def test_factors_chain_over_fetches(spark):
    got = rebased_history(spark.createDataFrame(FETCHES, BARS))
    rows = {(r.symbol, r.time.day - 1): (r.close, r.adj_factor, r.volume) for r in got.collect()}
    assert rows == {("AAA", 1): (25.0, 0.25, 101), ("AAA", 2): (27.5, 0.5, 102), ("AAA", 3): (30.0, 0.5, 103), ("AAA", 4): (30.5, 1.0, 104),
                    ("AAA", 5): (31.0, 1.0, 105), ("BBB", 1): (20.0, 2.0, 101), ("BBB", 2): (10.0, 2.0, 102), ("BBB", 3): (10.0, 1.0, 103),
                    ("BBB", 4): (None, 1.0, 104)}
    moved = {r.symbol: (r.bars, r.last_session.day - 1, r.oldest_factor) for r in rescaled_symbols(got).collect()}
    assert moved == {"AAA": (3, 3, 0.25), "BBB": (2, 2, 2.0)}


@pytest.fixture
def market(spark, tmp_path):
    """A folder of tables with the fetches up to some week, which later calls extend."""
    def write(weeks: int) -> str:
        root = str(tmp_path / f"market-{weeks}")
        rows = [r for r in FETCHES if r[-1] < datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(weeks=weeks)]
        spark.createDataFrame(rows, BARS).write.parquet(f"{root}/bars.parquet")
        return root
    return write


def test_rebasing_again_changes_nothing_until_a_fetch_arrives(spark, market, tmp_path):
    folder, root = str(tmp_path / "work"), market(2)
    first = restatements.rebase_restated_history(spark, root, folder)
    again = restatements.rebase_restated_history(spark, root, folder)
    assert again.inputFiles() == first.inputFiles()
    later = restatements.rebase_restated_history(spark, market(4), folder)
    assert later.inputFiles() != first.inputFiles()
    assert first.count() == 7 and later.count() == 9  # the old version can still be read


@pytest.mark.parametrize("together", [1, 3])
def test_a_stopped_replay_goes_on(spark, market, tmp_path, monkeypatch, together):
    root = market(4)
    whole = restatements.replay_fetches(spark, root, str(tmp_path / "whole"), together=2).orderBy("fetch_date").collect()
    assert [(r.bars, r.added, r.corrected, r.unchanged, r.stored_bars) for r in whole] == [
        (6, 6, 0, 0, 6), (5, 1, 4, 0, 7), (2, 1, 1, 0, 8), (2, 1, 1, 0, 9)]

    folder, enter, left = str(tmp_path / "stopped"), restatements.enter_version, [1]

    def stop_at_second(*args):
        if not left:
            raise KeyboardInterrupt
        left.pop()
        return enter(*args)

    monkeypatch.setattr(restatements, "enter_version", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        restatements.replay_fetches(spark, root, folder, together)
    monkeypatch.setattr(restatements, "enter_version", enter)
    for _ in range(2):
        assert restatements.replay_fetches(spark, root, folder, together).orderBy("fetch_date").collect() == whole
    last = restatements.last_version(spark, folder)
    assert last["version"] == -(-4 // together)
    assert spark.read.parquet(f"{last['path']}/bars").count() == 9
