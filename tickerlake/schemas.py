"""Explicit schemas of the market tables and a boundary check.

Each table has a canonical ``StructType``.  ``check_schema`` verifies that the
required columns exist with compatible types before an operator uses them;
extra columns pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

S, D, L, I, DT, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LISTING = _struct(
    ("symbol", S), ("exchange", S), ("type", S), ("organ_name", S), ("icb_code", S),
    ("index_groups", T.ArrayType(S)), ("listed_date", DT),
)
BARS = _struct(
    ("symbol", S), ("time", DT), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L),
    ("fetched_at", TS),
)
INDEX_BARS = _struct(
    ("index_code", S), ("time", DT), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L),
)
TICKS = _struct(
    ("id", L), ("symbol", S), ("time", TS), ("price", D), ("volume", L), ("side", S), ("match_type", S),
    ("received_at", TS),
)
BOOK_EVENTS = _struct(
    ("time", TS), ("symbol", S), ("id", L), ("side", S),
    ("price_1", D), ("volume_1", L), ("price_2", D), ("volume_2", L), ("price_3", D), ("volume_3", L),
)
FLOWS = _struct(
    ("symbol", S), ("trading_date", DT), ("investor", S), ("buy_vol", L), ("buy_val", D),
    ("sell_vol", L), ("sell_val", D),
)
HOLDER = _struct(("name", S), ("total_shares", L), ("rate", D), ("date", DT))
EVENT = _struct(
    ("event_type", S), ("ex_right_date", DT), ("record_date", DT), ("payout_date", DT), ("value", D), ("ratio", D),
)
PROFILES = _struct(
    ("symbol", S), ("fetched_at", TS), ("outstanding_shares", L),
    ("holders", T.ArrayType(HOLDER)), ("events", T.ArrayType(EVENT)),
)
STATEMENTS_KEYS = _struct(
    ("symbol", S), ("report", S), ("item", S), ("item_en", S), ("item_id", S), ("unit", S), ("levels", I),
    ("row_number", I),
)
FUNDS = _struct(
    ("short_name", S), ("name", S), ("fund_type", S), ("fund_owner_name", S), ("management_fee", D),
    ("inception_date", S), ("nav", D), ("nav_update_at", S),
    ("nav_history", T.ArrayType(_struct(("date", DT), ("nav", D)))),
)
MACRO_SERIES = _struct(
    ("report_time", DT), ("group_name", S), ("name", S), ("value", D), ("unit", S), ("source", S),
    ("report_type", S), ("last_updated", DT),
)
ARTICLES = _struct(
    ("url", S), ("title", S), ("short_description", S), ("content", S), ("publish_time", S), ("author", S),
    ("category", S), ("tags", S), ("view_counts", L), ("image_url", S), ("source", S), ("fetched_at", TS),
)
DERIVATIVES = _struct(
    ("symbol", S), ("kind", S), ("underlying_symbol", S), ("issuer", S), ("exercise_price", D), ("exercise_ratio", D),
    ("first_trading_date", DT), ("last_trading_date", DT), ("maturity_date", DT),
)
DERIVATIVE_BARS = _struct(
    ("symbol", S), ("time", DT), ("open", D), ("high", D), ("low", D), ("close", D), ("volume", L), ("open_interest", L),
    ("fetched_at", TS),
)
FEED_DOCS = _struct(("doc_id", L), ("source", S), ("kind", S), ("url", S), ("fetched_at", TS), ("body", S))

TABLES: dict[str, T.StructType] = {
    "listing": LISTING, "bars": BARS, "index_bars": INDEX_BARS, "ticks": TICKS, "book_events": BOOK_EVENTS,
    "flows": FLOWS, "profiles": PROFILES, "statements": STATEMENTS_KEYS, "funds": FUNDS,
    "macro_series": MACRO_SERIES, "articles": ARTICLES, "feed_docs": FEED_DOCS,
    "derivatives": DERIVATIVES, "derivative_bars": DERIVATIVE_BARS,
}

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _compatible(actual: T.DataType, wanted: T.DataType) -> bool:
    if type(actual) is type(wanted):
        if isinstance(wanted, T.ArrayType):
            return _compatible(actual.elementType, wanted.elementType)
        if isinstance(wanted, T.StructType):
            have = {f.name: f.dataType for f in actual.fields}
            return all(f.name in have and _compatible(have[f.name], f.dataType) for f in wanted.fields)
        return True
    if isinstance(wanted, T.TimestampType) and isinstance(actual, T.TimestampNTZType):
        return True
    return isinstance(actual, _NUMERIC) and isinstance(wanted, _NUMERIC)


class SchemaError(ValueError):
    """Raised when a table lacks a required column or carries an incompatible type."""


def schema_problems(df_schema: T.StructType, wanted: T.StructType, required: list[str] | None = None) -> list[str]:
    """Human-readable problems of ``df_schema`` against ``wanted`` (empty when fine)."""
    have = {f.name: f.dataType for f in df_schema.fields}
    names = required if required is not None else [f.name for f in wanted.fields]
    want = {f.name: f.dataType for f in wanted.fields}
    problems = []
    for name in names:
        if name not in have:
            problems.append(f"missing column {name}")
        elif not _compatible(have[name], want[name]):
            problems.append(f"column {name} is {have[name].simpleString()}, expected {want[name].simpleString()}")
    return problems


def check_schema(df: DataFrame, wanted: T.StructType, required: list[str] | None = None) -> DataFrame:
    """Return ``df`` unchanged if it carries the required columns with compatible types."""
    problems = schema_problems(df.schema, wanted, required)
    if problems:
        raise SchemaError("; ".join(problems))
    return df
