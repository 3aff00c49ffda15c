"""Technical indicators over the whole bar panel, every symbol at once.

Input is a panel with ``symbol, time, open, high, low, close, volume`` (one row
per symbol and session, already merged).  Moving-window indicators are
built-in window expressions over ``partitionBy(symbol).orderBy(time)`` frames
and stay in the JVM; true recurrences (seeded EMAs, Wilder smoothing,
supertrend, SAR, Fisher) use one per-symbol pandas scan.  Windows count bars,
not calendar days, and are null until full.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import recurrences as R
from tickerlake.functions import windows as W
from tickerlake.functions.scan import arr, scan

C = F.col


def _n(n: int):
    return F.count("close").over(W.rows(n))


# ---------------------------------------------------------------- moving averages
def wma_expr(x: str, n: int):
    """Linearly weighted mean of the last ``n`` values, newest weight ``n``."""
    num = sum((n - i) * W.prev(x, i) if i else n * C(x) for i in range(n))
    return F.when(F.count(x).over(W.rows(n)) == n, num / (n * (n + 1) / 2.0))


def alma_weights(n: int = 10, sigma: float = 6.0, offset: float = 0.85) -> list[float]:
    """Gaussian weights centred at offset * (n - 1) from the oldest bar, normalised to sum 1."""
    m, s = offset * (n - 1), n / sigma
    w = [math.exp(-((i - m) ** 2) / (2 * s * s)) for i in range(n)]
    return [v / sum(w) for v in w]


def sma_family(bars: DataFrame, sma_n: int = 14, wma_n: int = 10, vwma_n: int = 20, hma_n: int = 10,
               alma_n: int = 10) -> DataFrame:
    """SMA, WMA, VWMA, Hull and Arnaud Legoux moving averages of the close."""
    half, root = hma_n // 2, int(math.floor(math.sqrt(hma_n)))
    aw = alma_weights(alma_n)
    alma = sum(aw[alma_n - 1 - k] * (W.prev("close", k) if k else C("close")) for k in range(alma_n))
    vol_sum = F.sum("volume").over(W.rows(vwma_n))
    df = bars.withColumns({
        "sma": W.rolling_mean("close", sma_n),
        "wma": wma_expr("close", wma_n),
        "vwma": F.when(_n(vwma_n) == vwma_n, F.try_divide(F.sum(C("close") * C("volume")).over(W.rows(vwma_n)), vol_sum)),
        "_raw": 2 * wma_expr("close", half) - wma_expr("close", hma_n),
        "alma": F.when(_n(alma_n) == alma_n, alma),
    })
    return df.withColumn("hma", wma_expr("_raw", root)).select("symbol", "time", "sma", "wma", "vwma", "hma", "alma")


def ema_smma(bars: DataFrame, ema_n: int = 14, smma_n: int = 7) -> DataFrame:
    def k(p):
        c = arr(p, "close")
        return {"ema": R.ema(c, ema_n), "smma": R.rma(c, smma_n)}
    return scan(bars.select("symbol", "time", "close"), k, {"ema": "double", "smma": "double"}).select(
        "symbol", "time", "ema", "smma")


# ---------------------------------------------------------------- trend
def adx_dm(bars: DataFrame, n: int = 14) -> DataFrame:
    def k(p):
        pl, mi, dp, dm, adx = R.directional(arr(p, "high"), arr(p, "low"), arr(p, "close"), n)
        return {"plus_dm": pl, "minus_dm": mi, "di_plus": dp, "di_minus": dm, "adx": adx}
    out = {c: "double" for c in ("plus_dm", "minus_dm", "di_plus", "di_minus", "adx")}
    return scan(bars.select("symbol", "time", "high", "low", "close"), k, out).select("symbol", "time", *out)


def _mid(n: int):
    return F.when(_n(n) == n, (F.max("high").over(W.rows(n)) + F.min("low").over(W.rows(n))) / 2)


def ichimoku(bars: DataFrame, tenkan: int = 9, kijun: int = 26, senkou: int = 52, lagging: bool = True) -> DataFrame:
    """Conversion, base, leading spans (shifted forward ``kijun`` bars) and the opt-in lagging span."""
    df = bars.withColumns({"tenkan": _mid(tenkan), "kijun": _mid(kijun), "_b": _mid(senkou)})
    df = df.withColumns({
        "span_a": W.prev((C("tenkan") + C("kijun")) / 2, kijun),
        "span_b": W.prev("_b", kijun),
        "chikou": W.nxt("close", kijun) if lagging else F.lit(None).cast("double"),
    })
    return df.select("symbol", "time", "tenkan", "kijun", "span_a", "span_b", "chikou")


def psar(bars: DataFrame, af0: float = 0.02, af: float = 0.02, max_af: float = 0.2) -> DataFrame:
    def k(p):
        s, d = R.psar(arr(p, "high"), arr(p, "low"), af0, af, max_af)
        return {"psar": s, "direction": d}
    return scan(bars.select("symbol", "time", "high", "low", "close"), k, {"psar": "double", "direction": "int"}).select(
        "symbol", "time", "psar", "direction")


def supertrend(bars: DataFrame, length: int = 10, mult: float = 3.0) -> DataFrame:
    def k(p):
        line, d = R.supertrend(arr(p, "high"), arr(p, "low"), arr(p, "close"), length, mult)
        return {"line": line, "direction": d}
    return scan(bars.select("symbol", "time", "high", "low", "close"), k, {"line": "double", "direction": "int"}).select(
        "symbol", "time", "line", "direction")


def linreg_aroon(bars: DataFrame, n: int = 14, aroon_n: int = 14) -> DataFrame:
    pos = F.row_number().over(W.ordered()).cast("double")
    df = bars.withColumn("_x", pos)
    w = W.rows(n)
    end = F.regr_intercept("close", "_x").over(w) + F.regr_slope("close", "_x").over(w) * C("_x")
    wa = W.rows(aroon_n + 1)
    hi_pos = F.max_by("_x", F.struct(C("high"), C("_x"))).over(wa)
    lo_pos = F.max_by("_x", F.struct(-C("low"), C("_x"))).over(wa)
    full_a = _n(aroon_n + 1) == aroon_n + 1
    df = df.withColumns({
        "linreg": F.when(_n(n) == n, end),
        "aroon_up": F.when(full_a, 100.0 * (aroon_n - (C("_x") - hi_pos)) / aroon_n),
        "aroon_down": F.when(full_a, 100.0 * (aroon_n - (C("_x") - lo_pos)) / aroon_n),
    })
    return df.withColumn("aroon_osc", C("aroon_up") - C("aroon_down")).select(
        "symbol", "time", "linreg", "aroon_up", "aroon_down", "aroon_osc")


# ---------------------------------------------------------------- momentum
def rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    return scan(bars.select("symbol", "time", "close"), lambda p: {"rsi": R.rsi(arr(p, "close"), n)},
                {"rsi": "double"}).select("symbol", "time", "rsi")


def _stoch(x, hi, lo, n: int, key="symbol"):
    hh, ll = F.max(hi).over(W.rows(n, key)), F.min(lo).over(W.rows(n, key))
    return F.when(F.count(x).over(W.rows(n, key)) == n, F.try_divide(100.0 * (C(x) - ll), hh - ll))


def stoch_stochrsi(bars: DataFrame, k: int = 14, d: int = 3, smooth_k: int = 3, rsi_n: int = 14,
                   srsi_n: int = 14) -> DataFrame:
    df = scan(bars.select("symbol", "time", "high", "low", "close"),
              lambda p: {"_rsi": R.rsi(arr(p, "close"), rsi_n)}, {"_rsi": "double"})
    df = df.withColumns({"_raw": _stoch("close", "high", "low", k), "_raw_r": _stoch("_rsi", "_rsi", "_rsi", srsi_n)})
    df = df.withColumns({"stoch_k": W.rolling_mean("_raw", smooth_k), "srsi_k": W.rolling_mean("_raw_r", smooth_k)})
    df = df.withColumns({"stoch_d": W.rolling_mean("stoch_k", d), "srsi_d": W.rolling_mean("srsi_k", d)})
    return df.select("symbol", "time", "stoch_k", "stoch_d", "srsi_k", "srsi_d")


def momentum_oscillators(bars: DataFrame, roc_n: int = 9, fast: int = 5, slow: int = 34, cmo_n: int = 9,
                         willr_n: int = 14) -> DataFrame:
    hl2 = (C("high") + C("low")) / 2
    chg = C("close") - W.prev("close")
    df = bars.withColumns({"_hl2": hl2, "_chg": chg})
    g = F.sum(F.greatest(C("_chg"), F.lit(0.0))).over(W.rows(cmo_n))
    lo = F.sum(F.greatest(-C("_chg"), F.lit(0.0))).over(W.rows(cmo_n))
    hh, ll = F.max("high").over(W.rows(willr_n)), F.min("low").over(W.rows(willr_n))
    df = df.withColumns({
        "roc": 100.0 * (F.try_divide(C("close"), W.prev("close", roc_n)) - 1.0),
        "ao": W.rolling_mean("_hl2", fast) - W.rolling_mean("_hl2", slow),
        "cmo": F.when(F.count("_chg").over(W.rows(cmo_n)) == cmo_n, F.try_divide(100.0 * (g - lo), g + lo)),
        "willr": F.when(_n(willr_n) == willr_n, F.try_divide(-100.0 * (hh - C("close")), hh - ll)),
        "increasing": F.when(C("_chg").isNotNull(), (C("_chg") > 0).cast("int")),
        "decreasing": F.when(C("_chg").isNotNull(), (C("_chg") < 0).cast("int")),
    })
    return df.select("symbol", "time", "roc", "ao", "cmo", "willr", "increasing", "decreasing")


def _mean_abs_dev(x: str, n: int):
    w = W.rows(n)
    vals = F.collect_list(C(x)).over(w)
    m = F.avg(x).over(w)
    total = F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + F.abs(v - m))
    return F.when(F.count(x).over(w) == n, total / n)


def cci_mad(bars: DataFrame, n: int = 14, c: float = 0.015, mad_n: int = 30) -> DataFrame:
    df = bars.withColumn("_tp", (C("high") + C("low") + C("close")) / 3)
    df = df.withColumns({"_md": _mean_abs_dev("_tp", n), "mad": _mean_abs_dev("close", mad_n),
                         "_m": W.rolling_mean("_tp", n)})
    moved = F.max("_tp").over(W.rows(n)) != F.min("_tp").over(W.rows(n))
    df = df.withColumn("cci", F.when(moved & (C("_md") != 0), (C("_tp") - C("_m")) / (c * C("_md"))))
    return df.select("symbol", "time", "cci", "mad")


def tsi_kst(bars: DataFrame, fast: int = 13, slow: int = 25, signal: int = 13) -> DataFrame:
    def k(p):
        d = R.diff(arr(p, "close"))
        num = R.ema(R.ema(d, slow), fast)
        den = R.ema(R.ema(np.abs(d), slow), fast)
        with np.errstate(divide="ignore", invalid="ignore"):
            t = 100.0 * num / den
        t[~np.isfinite(t)] = np.nan
        return {"tsi": t, "tsi_signal": R.ema(t, signal)}
    df = scan(bars.select("symbol", "time", "close"), k, {"tsi": "double", "tsi_signal": "double"})

    def roc(n):
        return 100.0 * (F.try_divide(C("close"), W.prev("close", n)) - 1.0)
    df = df.withColumns({"_r1": roc(10), "_r2": roc(15), "_r3": roc(20), "_r4": roc(30)})
    df = df.withColumn("kst", W.rolling_mean("_r1", 10) + 2 * W.rolling_mean("_r2", 10)
                       + 3 * W.rolling_mean("_r3", 10) + 4 * W.rolling_mean("_r4", 15))
    df = df.withColumn("kst_signal", W.rolling_mean("kst", 9))
    return df.select("symbol", "time", "tsi", "tsi_signal", "kst", "kst_signal")


def uo_cg(bars: DataFrame, fast: int = 7, medium: int = 14, slow: int = 28, cg_n: int = 10) -> DataFrame:
    pc = W.prev("close")
    df = bars.withColumns({"_bp": C("close") - F.least(C("low"), pc),
                           "_tr": F.greatest(C("high"), pc) - F.least(C("low"), pc)})
    df = df.withColumns({"_bp": F.when(pc.isNotNull(), C("_bp")), "_tr": F.when(pc.isNotNull(), C("_tr"))})

    def avg_ratio(n):
        return F.try_divide(W.rolling_sum("_bp", n), W.rolling_sum("_tr", n))
    num = sum((i + 1) * (W.prev("close", i) if i else C("close")) for i in range(cg_n))
    den = F.sum("close").over(W.rows(cg_n))
    df = df.withColumns({
        "uo": 100.0 * (4 * avg_ratio(fast) + 2 * avg_ratio(medium) + avg_ratio(slow)) / 7,
        "cg": F.when(_n(cg_n) == cg_n, -F.try_divide(num, den)),
    })
    return df.select("symbol", "time", "uo", "cg")


def fisher(bars: DataFrame, n: int = 9) -> DataFrame:
    def k(p):
        f, s = R.fisher(arr(p, "high"), arr(p, "low"), n)
        return {"fisher": f, "signal": s}
    return scan(bars.select("symbol", "time", "high", "low"), k, {"fisher": "double", "signal": "double"}).select(
        "symbol", "time", "fisher", "signal")


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    def k(p):
        m, s, h = R.macd(arr(p, "close"), fast, slow, signal)
        return {"macd": m, "signal": s, "hist": h}
    return scan(bars.select("symbol", "time", "close"), k, {"macd": "double", "signal": "double", "hist": "double"}).select(
        "symbol", "time", "macd", "signal", "hist")


# ---------------------------------------------------------------- volatility
def bbands_columns(df: DataFrame, n: int = 14, k: float = 2.0) -> DataFrame:
    mid, sd = W.rolling_mean("close", n), W.rolling_std("close", n, sample=False)
    df = df.withColumns({"middle": mid, "_sd": sd})
    return df.withColumns({"upper": C("middle") + k * C("_sd"), "lower": C("middle") - k * C("_sd")})


def bbands(bars: DataFrame, n: int = 14, k: float = 2.0) -> DataFrame:
    df = bbands_columns(bars, n, k)
    df = df.withColumns({
        "bandwidth": F.try_divide(100.0 * (C("upper") - C("lower")), C("middle")),
        "percent_b": F.when(C("upper") != C("lower"), (C("close") - C("lower")) / (C("upper") - C("lower"))),
    })
    return df.select("symbol", "time", "lower", "middle", "upper", "bandwidth", "percent_b")


def true_range_expr():
    pc = W.prev("close")
    tr = F.greatest(C("high") - C("low"), F.abs(C("high") - pc), F.abs(C("low") - pc))
    return F.when(pc.isNotNull(), tr)


def atr_keltner(bars: DataFrame, n: int = 14, kc_n: int = 20, kc_k: float = 2.0) -> DataFrame:
    def k(p):
        h, lo, c = arr(p, "high"), arr(p, "low"), arr(p, "close")
        tr = R.true_range(h, lo, c)
        mid, band = R.ema(c, kc_n), R.ema(tr, kc_n)
        return {"true_range": tr, "atr": R.rma(tr, n), "kc_lower": mid - kc_k * band, "kc_mid": mid,
                "kc_upper": mid + kc_k * band}
    out = {c: "double" for c in ("true_range", "atr", "kc_lower", "kc_mid", "kc_upper")}
    return scan(bars.select("symbol", "time", "high", "low", "close"), k, out).select("symbol", "time", *out)


def dispersion_channels(bars: DataFrame, std_n: int = 14, var_n: int = 30, don_n: int = 20, mid_n: int = 14) -> DataFrame:
    df = bars.withColumns({
        "stdev": W.rolling_std("close", std_n),
        "variance": W.rolling_var("close", var_n),
        "donchian_lower": W.rolling_min("low", don_n),
        "donchian_upper": W.rolling_max("high", don_n),
        "midprice": _mid(mid_n),
    })
    df = df.withColumn("donchian_mid", (C("donchian_lower") + C("donchian_upper")) / 2)
    return df.select("symbol", "time", "stdev", "variance", "donchian_lower", "donchian_mid", "donchian_upper",
                     "midprice")


def mass_ulcer(bars: DataFrame, fast: int = 9, slow: int = 25, ui_n: int = 14) -> DataFrame:
    def k(p):
        r = arr(p, "high") - arr(p, "low")
        e1 = R.ema(r, fast)
        e2 = R.ema(e1, fast)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = e1 / e2
        ratio[~np.isfinite(ratio)] = np.nan
        import pandas as pd
        return {"massi": pd.Series(ratio).rolling(slow, min_periods=slow).sum().to_numpy()}
    df = scan(bars.select("symbol", "time", "high", "low", "close"), k, {"massi": "double"})
    peak = F.max("close").over(W.rows(ui_n))
    df = df.withColumn("_dd", F.when(_n(ui_n) == ui_n, F.try_divide(100.0 * (C("close") - peak), peak)))
    df = df.withColumn("ui", F.sqrt(W.rolling_mean(C("_dd") * C("_dd"), ui_n)))
    return df.select("symbol", "time", "massi", "ui")


def squeeze(bars: DataFrame, n: int = 20, bb_k: float = 2.0, scalars=(2.0, 1.5, 1.0), on_scalar: float = 1.5) -> DataFrame:
    df = bars.withColumn("_tr", true_range_expr())
    m, sd = W.rolling_mean("close", n), W.rolling_std("close", n, sample=False)
    df = df.withColumns({"_m": m, "_sd": sd, "_atr": W.rolling_mean("_tr", n),
                         "_hh": W.rolling_max("high", n), "_ll": W.rolling_min("low", n)})

    def inside(s):
        bl, bu = C("_m") - bb_k * C("_sd"), C("_m") + bb_k * C("_sd")
        kl, ku = C("_m") - s * C("_atr"), C("_m") + s * C("_atr")
        return (bl > kl) & (bu < ku)
    df = df.withColumn("_x", F.row_number().over(W.ordered()).cast("double"))
    df = df.withColumn("_dev", C("close") - ((C("_hh") + C("_ll")) / 2 + C("_m")) / 2)
    w = W.rows(n)
    end = F.regr_intercept("_dev", "_x").over(w) + F.regr_slope("_dev", "_x").over(w) * C("_x")
    wide, normal, narrow = scalars
    df = df.withColumns({
        "squeeze_on": inside(on_scalar), "squeeze_wide": inside(wide), "squeeze_normal": inside(normal),
        "squeeze_narrow": inside(narrow),
        "momentum": F.when(F.count("_dev").over(w) == n, end),
    })
    return df.select("symbol", "time", "squeeze_on", "squeeze_wide", "squeeze_normal", "squeeze_narrow", "momentum")


# ---------------------------------------------------------------- volume
def volume_flow(bars: DataFrame, cmf_n: int = 20, mfi_n: int = 14) -> DataFrame:
    chg = C("close") - W.prev("close")
    rng = C("high") - C("low")
    clv = F.when(rng == 0, F.lit(0.0)).otherwise(F.try_divide(2 * C("close") - C("high") - C("low"), rng))
    df = bars.withColumns({"_chg": chg, "_clv": clv, "_tp": (C("high") + C("low") + C("close")) / 3,
                           "_pv": W.prev("volume")})
    df = df.withColumns({
        "_obv_step": F.when(C("_chg").isNull(), C("volume")).otherwise(F.signum("_chg").cast("long") * C("volume")),
        "_mf": C("_tp") * C("volume"),
        "_dtp": C("_tp") - W.prev("_tp"),
        "_nvi_f": F.when(C("volume") < C("_pv"), F.try_divide("close", W.prev("close"))).otherwise(F.lit(1.0)),
    })
    cum = W.cumulative()
    vsum = F.sum("volume").over(W.rows(cmf_n))
    pos = F.sum(F.when(C("_dtp") > 0, C("_mf")).otherwise(0.0)).over(W.rows(mfi_n))
    neg = F.sum(F.when(C("_dtp") < 0, C("_mf")).otherwise(0.0)).over(W.rows(mfi_n))
    df = df.withColumns({
        "obv": F.sum("_obv_step").over(cum),
        "ad": F.sum(C("_clv") * C("volume")).over(cum),
        "cmf": F.when(_n(cmf_n) == cmf_n, F.try_divide(F.sum(C("_clv") * C("volume")).over(W.rows(cmf_n)), vsum)),
        "mfi": F.when(F.count("_dtp").over(W.rows(mfi_n)) == mfi_n, F.try_divide(100.0 * pos, pos + neg)),
        "nvi": 1000.0 * F.product("_nvi_f").over(cum),
    })
    return df.select("symbol", "time", "obv", "ad", "cmf", "mfi", "nvi")


def volume_oscillators(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, efi_n: int = 13,
                       eom_n: int = 14, divisor: float = 100000000.0) -> DataFrame:
    def k(p):
        v, c = arr(p, "volume"), arr(p, "close")
        f, s = R.ema(v, fast), R.ema(v, slow)
        with np.errstate(divide="ignore", invalid="ignore"):
            pvo = 100.0 * (f - s) / s
        pvo[~np.isfinite(pvo)] = np.nan
        sig = R.ema(pvo, signal)
        return {"pvo": pvo, "pvo_signal": sig, "pvo_hist": pvo - sig, "efi": R.ema(R.diff(c) * v, efi_n)}
    out = {c: "double" for c in ("pvo", "pvo_signal", "pvo_hist", "efi")}
    df = scan(bars.select("symbol", "time", "high", "low", "close", "volume"), k, out)
    hl2 = (C("high") + C("low")) / 2
    df = df.withColumn("_hl2", hl2)
    df = df.withColumn("_e", F.try_divide((C("_hl2") - W.prev("_hl2")) * (C("high") - C("low")) * divisor,
                                          C("volume").cast("double")))
    df = df.withColumn("eom", W.rolling_mean("_e", eom_n))
    return df.select("symbol", "time", "pvo", "pvo_signal", "pvo_hist", "efi", "eom")


def volume_profile(bars: DataFrame, bins: int = 10) -> DataFrame:
    """Up-bar, down-bar and total volume in equal-width close bins per symbol (whole series)."""
    k = W.whole()
    df = bars.withColumns({"_lo": F.min("close").over(k), "_hi": F.max("close").over(k)})
    raw = F.floor(bins * (C("close") - C("_lo")) / (C("_hi") - C("_lo"))).cast("int") + 1
    df = df.withColumn("bin", F.when(C("_hi") == C("_lo"), F.lit(1)).otherwise(F.least(raw, F.lit(bins))))
    width = (C("_hi") - C("_lo")) / bins
    out = df.groupBy("symbol", "bin").agg(
        F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
        F.sum(F.when(C("close") > C("open"), C("volume")).otherwise(0)).alias("up_volume"),
        F.sum(F.when(C("close") < C("open"), C("volume")).otherwise(0)).alias("down_volume"),
        F.sum("volume").alias("total_volume"))
    width = (C("_hi") - C("_lo")) / bins
    return out.select("symbol", "bin", (C("_lo") + (C("bin") - 1) * width).alias("bin_low"),
                      (C("_lo") + C("bin") * width).alias("bin_high"), "up_volume", "down_volume", "total_volume")


def anchor_period(anchor: str = "M"):
    if anchor == "D":
        return C("time")
    if anchor == "W":
        return F.date_trunc("week", C("time"))
    return F.date_trunc("month", C("time"))


def anchored_vwap(bars: DataFrame, anchor: str = "M") -> DataFrame:
    df = bars.withColumns({"_p": anchor_period(anchor), "_tpv": (C("high") + C("low") + C("close")) / 3 * C("volume")})
    w = W.cumulative(["symbol", "_p"])
    df = df.withColumn("vwap", F.try_divide(F.sum("_tpv").over(w), F.sum("volume").over(w).cast("double")))
    return df.select("symbol", "time", "vwap")


def pivots_transforms(bars: DataFrame) -> DataFrame:
    """hl2, hlc3, ohlc4 and traditional pivots from the symbol's previous month with bars."""
    df = bars.withColumn("_m", F.date_trunc("month", C("time")))
    mw = W.whole(["symbol", "_m"])
    df = df.withColumns({"_H": F.max("high").over(mw), "_L": F.min("low").over(mw),
                         "_C": F.max_by("close", "time").over(mw)})
    first_of_month = W.prev("_m").isNull() | (W.prev("_m") != C("_m"))
    prev_vals = {k: F.when(first_of_month, W.prev(k)) for k in ("_H", "_L", "_C")}
    df = df.withColumns({k + "p": v for k, v in prev_vals.items()})
    fm = W.cumulative(["symbol", "_m"])
    df = df.withColumns({k + "p": F.first(k + "p", ignorenulls=True).over(fm)
                         for k in ("_H", "_L", "_C")})
    p = (C("_Hp") + C("_Lp") + C("_Cp")) / 3
    df = df.withColumn("p", p)
    return df.select(
        "symbol", "time", ((C("high") + C("low")) / 2).alias("hl2"),
        ((C("high") + C("low") + C("close")) / 3).alias("hlc3"),
        ((C("open") + C("high") + C("low") + C("close")) / 4).alias("ohlc4"), "p",
        (2 * C("p") - C("_Lp")).alias("r1"), (2 * C("p") - C("_Hp")).alias("s1"),
        (C("p") + (C("_Hp") - C("_Lp"))).alias("r2"), (C("p") - (C("_Hp") - C("_Lp"))).alias("s2"))


def rsi_simple(bars: DataFrame, n: int = 14) -> DataFrame:
    """RSI from plain rolling means of gains and losses (the first change counts as 0)."""
    chg = F.coalesce(C("close") - W.prev("close"), F.lit(0.0))
    df = bars.withColumn("_c", chg)
    df = df.withColumns({"_ag": F.when(_n(n) == n, F.avg(F.greatest(C("_c"), F.lit(0.0))).over(W.rows(n))),
                         "_al": F.when(_n(n) == n, F.avg(F.greatest(-C("_c"), F.lit(0.0))).over(W.rows(n)))})
    df = df.withColumn("rsi", F.when((C("_al") == 0) & (C("_ag") > 0), F.lit(100.0))
                       .when(C("_al") > 0, 100.0 - 100.0 / (1.0 + C("_ag") / C("_al"))))
    return df.select("symbol", "time", "rsi")
