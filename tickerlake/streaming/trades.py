"""Streaming operators over the trade stream: bars, rolling stats, market totals, alerts, runs, landing.

Every operator takes a streaming DataFrame of ticks and a run folder (for its
checkpoint and output), runs to the end of the available input
(``availableNow``; the same plans run continuously with a processing-time
trigger) and returns its result read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tickerlake.streaming import sinks as S
from tickerlake.streaming import state as ST
from tickerlake.streaming.sources import LATENESS, is_late, market_session_date

C = F.col

TICK_COLUMNS = ["id", "symbol", "time", "price", "volume", "side", "match_type", "received_at"]
REQUIRED = ["id", "symbol", "time", "price", "volume", "match_type", "received_at"]
OPEN_FILES = 64


def priced() -> Column:
    """A trade's price after its time and id: the least value is the first trade's, the greatest the last one's."""
    return F.struct("time", "id", "price")


def trade_parts(ticks: DataFrame, folder: str, interval: str = "1 minute", available_now: bool = True, **measures: Column) -> DataFrame:
    """Aggregates of the counted trades per symbol and ``interval`` (its start in ``start``), a row for each batch that has some.

    Late trades are dropped, and of each id the first arrival counts.  Trades are
    dealt out by symbol and interval, so a busy symbol is shared among tasks, and
    one shuffle serves both the ids and the aggregates.  A redelivery can only
    be on time within the lateness limit, so later batches need no older ids:
    the others are forgotten.  The ids lie in two folders written in turn, and a
    batch that is run again after a restart finds those of the batch before it.
    """
    parts = f"{folder}/parts"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ids = batch.select("id", "time")
        trades = (batch.withColumn("start", F.window("time", interval)["start"]).repartition("symbol", "start")
                  .groupBy("symbol", "start", "id", "time")
                  .agg(F.min_by(F.struct("price", "volume", "side"), "received_at").alias("t")).select("symbol", "start", "id", "time", "t.*"))
        if batch_id:
            before = spark.read.schema(ids.schema).parquet(f"{folder}/ids/{(batch_id - 1) % 2}")
            trades, ids = trades.join(before, ["id", "time"], "left_anti"), ids.union(before)
        (trades.groupBy("symbol", "start").agg(*(m.alias(name) for name, m in measures.items()))
         .write.mode("overwrite").parquet(f"{parts}/_batch={batch_id}"))
        last = ids.agg(F.max("time").alias("last"))
        recent = ids.join(F.broadcast(last), C("time") >= C("last") - F.expr(f"INTERVAL {LATENESS}"))
        recent.select("id", "time").distinct().write.mode("overwrite").parquet(f"{folder}/ids/{batch_id % 2}")

    on_time = ticks.filter(~is_late()).select("id", "symbol", "time", "price", "volume", "side", "received_at")
    S.run_batches(on_time, write, f"{folder}/checkpoint", available_now)
    return ticks.sparkSession.read.parquet(parts).drop("_batch")


def minute_bars(ticks: DataFrame, folder: str, available_now: bool = True,
                interval: str = "1 minute") -> tuple[DataFrame, dict]:
    """OHLCV bars per symbol and ``interval`` (one minute by default); each trade once, late trades dropped and counted.

    Returns the bars and ``{"rows", "late"}``: all trades read so far,
    also by earlier runs on the same folder, and the late ones among them.
    """
    parts = trade_parts(ticks, folder, interval, available_now, first=F.min(priced()), last=F.max(priced()), high=F.max("price"),
                        low=F.min("price"), volume=F.sum("volume"), trades=F.count("*"))
    out = parts.groupBy("symbol", C("start").alias("window_start")).agg(
        F.min("first")["price"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max("last")["price"].alias("close"), F.sum("volume").alias("volume"), F.sum("trades").alias("trades"))
    report = S.count_rows(ticks.select("time", "received_at"), {"rows": F.lit(True), "late": is_late()}, f"{folder}/lateness",
                          f"{folder}/lateness_checkpoint", available_now)
    return out, report


def rolling_stats(ticks: DataFrame, folder: str, size: str = "5 minutes", slide: str = "1 minute", part: str = "1 minute") -> DataFrame:
    """Sliding-window trade count, volume, VWAP, high, low and price deviation per symbol.

    The stream keeps the figures of every ``part``, of which ``size`` and ``slide``
    are multiples; the view joins them into windows.
    """
    parts = trade_parts(ticks, folder, part, trades=F.count("*"), volume=F.sum("volume"), value=F.sum(C("price") * C("volume")),
                        high=F.max("price"), low=F.min("price"), priced=F.count("price"), mean=F.avg("price"), variance=F.var_pop("price"))
    windows = parts.repartition("symbol").groupBy("symbol", F.window("start", size, slide).alias("w")).agg(
        F.sum("trades").alias("trades"), F.sum("volume").alias("volume"), (F.sum("value") / F.sum("volume")).alias("vwap"),
        F.max("high").alias("high"), F.min("low").alias("low"), F.sum("priced").alias("priced"),
        F.try_divide(F.sum(C("priced") * C("mean")), F.sum("priced")).alias("mean"),
        F.collect_list(F.struct("priced", "mean", "variance")).alias("parts"))
    squares = F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["priced"] * (
        p["variance"] + (p["mean"] - C("mean")) * (p["mean"] - C("mean"))))
    return windows.select("symbol", C("w.start").alias("window_start"), C("w.end").alias("window_end"), "trades", "volume",
                          "vwap", "high", "low", F.when(C("high") == C("low"), 0.0)
                          .otherwise(F.sqrt(F.try_divide(squares, C("priced")))).alias("price_std"))


def market_totals(ticks: DataFrame, folder: str) -> DataFrame:
    """Per minute: market volume, value, buyer-minus-seller volume, and symbols up / down on the session.

    The stream keeps per (symbol, minute) totals with the minute's first and
    last price.  The view then compares each symbol's last price in a minute
    with its first counted price of the session, and sums over symbols.
    """
    signed = F.when(C("side") == "B", C("volume")).when(C("side") == "S", -C("volume")).otherwise(0)
    parts = trade_parts(ticks, folder, volume=F.sum("volume"), value=F.sum(C("price") * C("volume") * F.lit(1000.0)),
                        net_volume=F.sum(signed), first=F.min(priced()), last=F.max(priced()))
    minutes = parts.groupBy("symbol", market_session_date(C("start")).alias("session_date"), C("start").alias("window_start")).agg(
        F.sum("volume").alias("volume"), F.sum("value").alias("value"), F.sum("net_volume").alias("net_volume"),
        F.min("first")["price"].alias("first_price"), F.max("last")["price"].alias("last_price"))
    opening = minutes.groupBy("symbol", "session_date").agg(
        F.min_by("first_price", C("window_start")).alias("session_open"))
    joined = minutes.join(opening, ["symbol", "session_date"])
    return (joined.groupBy("window_start")
            .agg(F.sum("volume").alias("volume"), F.sum("value").alias("value"),
                 F.sum("net_volume").alias("net_volume"),
                 F.count(F.when(C("last_price") > C("session_open"), 1)).alias("advancing"),
                 F.count(F.when(C("last_price") < C("session_open"), 1)).alias("declining")))


def indicator_alerts(ticks: DataFrame, folder: str) -> DataFrame:
    """RSI(14) threshold and MACD(12, 26, 9) cross alerts on one-minute closes, per symbol, with bounded state.

    One stream turns trades into each minute's last trade; a second one reads
    these and keeps the indicators of every symbol, so that no task holds a symbol's trades.
    """
    spark, parts = ticks.sparkSession, trade_parts(ticks, folder, last=F.max(priced()))
    closes = (spark.readStream.schema(parts.schema).parquet(f"{folder}/parts").withWatermark("start", LATENESS)
              .select("symbol", "start", F.unix_micros("start").alias("ws_us"), F.unix_micros("last.time").alias("t_us"), "last.id", "last.price"))
    alerts = closes.groupBy("symbol").applyInPandasWithState(
        ST.alert_state, ST.ALERT_SCHEMA, "state string", "append", GroupStateTimeout.EventTimeTimeout)
    S.run_files(alerts, f"{folder}/log", f"{folder}/alerts_checkpoint")
    return (S.snapshot_view(spark.read.parquet(f"{folder}/log"), "symbol", "ws_us")
            .select("symbol", F.timestamp_micros("ws_us").alias("window_start"), "alert", "close", "value"))


def volume_spikes(ticks: DataFrame, folder: str, n: int = 20, k: float = 3.0) -> DataFrame:
    """One-minute bars whose volume exceeds ``k`` times the mean of the symbol's previous ``n`` bars.

    The stream keeps the minute bars; the comparison is a view over them.
    """
    bars, _ = minute_bars(ticks, folder)
    before = Window.partitionBy("symbol").orderBy("window_start").rowsBetween(-n, -1)
    rows = bars.withColumns({"mean_prev": F.avg("volume").over(before), "_bars": F.count("*").over(before)})
    spikes = rows.filter((C("_bars") == n) & (C("volume") > k * C("mean_prev")))
    return spikes.select("symbol", "window_start", "volume", "mean_prev", F.try_divide(C("volume"), C("mean_prev")).alias("ratio"))


def activity_runs(ticks: DataFrame, folder: str, gap_minutes: int = 5) -> DataFrame:
    """Runs of trades per symbol at most ``gap_minutes`` (one or more) apart; run_end is the last trade plus the gap.

    Trades of one minute are never further apart than that, so the stream keeps
    only each minute's first and last trade, count and volume, and the view joins
    minutes into runs.
    """
    parts = trade_parts(ticks, folder, first=F.min("time"), last=F.max("time"), trades=F.count("*"), volume=F.sum("volume"))
    rows = parts.groupBy("symbol", "start").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trades").alias("trades"), F.sum("volume").alias("volume"))
    series, gap = Window.partitionBy("symbol").orderBy("start"), F.make_interval(mins=F.lit(gap_minutes))
    rows = rows.withColumn("_new", (C("first") > F.lag("last").over(series) + gap).cast("int"))
    rows = rows.withColumn("_run", F.coalesce(F.sum("_new").over(series), F.lit(0)))
    return rows.groupBy("symbol", "_run").agg(
        F.min("first").alias("run_start"), (F.max("last") + gap).alias("run_end"), F.sum("trades").alias("trades"),
        F.sum("volume").alias("volume")).drop("_run")


def select_events(ticks: DataFrame, folder: str, symbols: list[str], match_types: list[str] | None = None) -> DataFrame:
    """Trades of the chosen symbols (and match types), every input row, as a typed stream landed in files."""
    df = ticks.filter(C("symbol").isin(symbols))
    if match_types:
        df = df.filter(C("match_type").isin(match_types))
    S.run_files(df.select(*TICK_COLUMNS), f"{folder}/events", f"{folder}/checkpoint")
    return ticks.sparkSession.read.parquet(f"{folder}/events")


def land_ticks(ticks: DataFrame, folder: str, available_now: bool = True) -> DataFrame:
    """Land trades in a table partitioned by session date, each id stored once, however late.

    Rows missing a required field go to ``quarantine`` with the reason.  The
    de-duplication state is the table itself: each micro-batch keeps its
    earliest-received copy per id, anti-joins the ids already stored for the
    session dates it touches (earlier batches only), and writes its rows into
    its own ``_batch`` partition with a dynamic overwrite, so a batch re-run
    after a restart replaces itself.  Nothing grows in memory with the number
    of ids.
    """
    table, quarantine = f"{folder}/table", f"{folder}/quarantine"
    missing = F.concat_ws(",", *[F.when(C(c).isNull(), F.lit(c)) for c in REQUIRED])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = batch.withColumn("_missing", missing).persist()
        try:
            bad = checked.filter(C("_missing") != "")
            (bad.withColumn("reason", F.concat(F.lit("missing "), C("_missing"))).drop("_missing")
             .withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(quarantine))
            good = checked.filter(C("_missing") == "").drop("_missing")
            first = (good.groupBy("id").agg(F.min_by(F.struct(*TICK_COLUMNS), F.struct("received_at")).alias("r"))
                     .select("r.*").withColumn("session_date", market_session_date(C("time"))))
            try:
                stored = spark.read.parquet(table).filter(C("_batch") < batch_id)
                dates = first.select("session_date").distinct()
                stored_ids = stored.join(F.broadcast(dates), "session_date", "left_semi").select("session_date", "id")
                first = first.join(stored_ids, ["session_date", "id"], "left_anti")
            except AnalysisException as err:
                if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                    raise
            (first.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("session_date", "_batch").parquet(table))
        finally:
            checked.unpersist()

    w = ticks.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()
    if available_now:
        q.awaitTermination()
    return ticks.sparkSession.read.parquet(table).drop("_batch").select(*TICK_COLUMNS, "session_date")


def sink_events(ticks: DataFrame, book: DataFrame, folder: str) -> DataFrame:
    """Trades and book updates landed together, split by event type and session date, exactly once.

    Both streams are projected onto (event_type, session_date, symbol, time,
    payload JSON) and unioned into one stream with a single checkpoint.  Each
    micro-batch has a folder of its own, so a batch that is run again replaces itself.
    Returns the row count per event type and session date, read back.
    """
    def shaped(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("event_type"), market_session_date(C("time")).alias("session_date"),
                         "symbol", "time", F.to_json(F.struct(*df.columns)).alias("payload"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # With a file open per type and date, no task has to sort its payloads first. The setting holds for this stream only.
        batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)
        batch.write.mode("overwrite").partitionBy("event_type", "session_date").parquet(f"{folder}/events/_batch={batch_id}")

    S.run_batches(shaped(ticks, "trade").unionByName(shaped(book, "book")), write, f"{folder}/checkpoint")
    stored = ticks.sparkSession.read.parquet(f"{folder}/events")
    return (stored.groupBy("event_type", "session_date").agg(F.count(F.lit(1)).alias("rows"))
            .select("event_type", C("session_date").cast("date").alias("session_date"), "rows"))
