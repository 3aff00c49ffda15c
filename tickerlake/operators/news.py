"""News: feed parsing, article extraction, text cleaning, de-duplication and term statistics.

Everything here is a built-in Spark expression (Java regular expressions,
higher-order array functions, aggregates); the only Python step is Unicode
NFC normalisation, an Arrow-batched pandas UDF.  Feeds and pages are parsed
with regular expressions over the stored body, so a truncated document
yields only its complete elements and never raises.

Grouping by url, title or word uses ``min_by`` / ``count`` aggregates, which
combine map-side before the shuffle, so a hot source or a repeated title is
never gathered into one task.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.ranking import top_k, top_k_global
from tickerlake.functions.text import nfc

C = F.col

# Stop words dropped before counting title phrases (Vietnamese function words and 'the').
STOP_WORDS = ["và", "của", "các", "có", "được", "cho", "với", "trong", "là", "the"]

# A word: a maximal run of Unicode letters, digits or underscore.
WORD = r"[\p{L}\p{N}_]+"

# Characters kept by clean_text besides letters, digits and white space.
KEPT_PUNCTUATION = ".,!?-:;%()"

MARKET_OFFSET = "+07:00"


# ---------------------------------------------------------------- small text expressions
def url_key(url: Column | str = "url") -> Column:
    """The url with any query string removed (``?utm_source=rss`` and the like)."""
    u = C(url) if isinstance(url, str) else url
    return F.regexp_replace(u, r"\?.*$", "")


def strip_ws(c: Column) -> Column:
    """Trim white space of any kind (not only spaces) at both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    """Runs of white space as one space, ends trimmed."""
    return strip_ws(F.regexp_replace(c, r"(?U)\s+", " "))


def strip_tags(c: Column) -> Column:
    return F.regexp_replace(c, r"<[^>]*>", "")


def _character(entity: Column) -> Column:
    """The character of a decimal or hexadecimal entity; an ampersand stays an entity, and so does an impossible code."""
    digits = F.regexp_extract(entity, "([0-9A-Fa-f]+);", 1)
    code = F.when(F.lower(entity).startswith("&#x"), F.conv(digits, 16, 10)).otherwise(digits).try_cast("int")
    possible = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    return (F.when(code == 38, "&amp;")
            .when(possible, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(entity))


def decode_entities(c: Column) -> Column:
    """The five predefined XML entities and numeric ones; ``&amp;`` last."""
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'")):
        c = F.replace(c, F.lit(ent), F.lit(ch))
    numeric = F.array_distinct(F.regexp_extract_all(c, F.lit("&#(?:[0-9]+|[xX][0-9A-Fa-f]+);"), F.lit(0)))
    c = F.when(F.contains(c, F.lit("&#")), F.aggregate(numeric, c, lambda text, e: F.replace(text, e, _character(e)))).otherwise(c)
    return F.replace(c, F.lit("&amp;"), F.lit("&"))


def element(text: Column, name: str) -> Column:
    """Inner text of the first complete ``<name>`` element, null when there is none."""
    pattern = rf"(?s)<{name}(?:\s[^>]*)?>(.*?)</{name}>"
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1))


def by_class(text: Column, cls: str, tag: str = r"\w+") -> Column:
    """Inner markup of the first element whose class list holds ``cls``, null when absent."""
    pattern = rf"(?s)<({tag})\s[^>]*class=\"(?:[^\"]*\s)?{cls}(?:\s[^\"]*)?\"[^>]*>(.*?)</\1>"
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 2))


def node_text(markup: Column) -> Column:
    """Visible text of a markup fragment: tags removed, entities decoded, white space collapsed."""
    return collapse_ws(decode_entities(strip_tags(markup)))


def unwrap_cdata(c: Column) -> Column:
    """CDATA content verbatim, otherwise the entity-decoded text; trimmed either way."""
    cdata = r"(?s)^\s*<!\[CDATA\[(.*?)\]\]>\s*$"
    return strip_ws(F.when(c.rlike(cdata), F.regexp_extract(c, cdata, 1)).otherwise(decode_entities(c)))


def parse_rfc822(c: Column) -> Column:
    """RFC 822 dates (``Thu, 24 Oct 2024 17:26:44 +0700``); the weekday is dropped before parsing."""
    s = F.regexp_replace(strip_ws(c), r"^[A-Za-z]{3},\s*", "")
    return F.coalesce(F.try_to_timestamp(s, F.lit("d MMM yyyy HH:mm:ss Z")),
                      F.try_to_timestamp(s, F.lit("d MMM yyyy HH:mm:ss z")),
                      F.try_to_timestamp(s, F.lit("d MMM yyyy HH:mm Z")))


def parse_iso8601(c: Column) -> Column:
    """ISO 8601 instants with ``Z`` or an offset; a bare date is midnight UTC."""
    s = strip_ws(c)
    return F.coalesce(F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
                      F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mmXXX")),
                      F.try_to_timestamp(F.concat(s, F.lit("T00:00:00Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def wall_time(ts: Column, offset: str = MARKET_OFFSET) -> Column:
    """Wall-clock time of an instant at a fixed UTC offset, as ``timestamp_ntz``.

    Built from the instant's epoch microseconds, so the result does not depend
    on the session time zone.
    """
    sign = -1 if offset.startswith("-") else 1
    hh, mm = offset[1:].split(":")
    shift = sign * (int(hh) * 3600 + int(mm) * 60) * 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts) + F.lit(shift), epoch)


def market_date(ts: Column, offset: str = MARKET_OFFSET) -> Column:
    return F.to_date(wall_time(ts, offset))


def nfc_text(c: Column | str) -> Column:
    return nfc(C(c) if isinstance(c, str) else c)


def _nfc_literal(s: str) -> str:
    return unicodedata.normalize("NFC", s)


def words(text: Column) -> Column:
    """Array of the words of ``text`` after NFC and lower-casing."""
    return F.regexp_extract_all(F.lower(nfc(text)), F.lit(WORD), 0)


# ---------------------------------------------------------------- feeds
def parse_rss(docs: DataFrame) -> DataFrame:
    """One row per complete RSS ``<item>``: link, title, description and publication instant."""
    items = docs.filter(C("kind") == "rss").select(
        "doc_id", "kind", "source", "fetched_at",
        F.posexplode(F.regexp_extract_all(C("body"), F.lit(r"(?s)<item(?:\s[^>]*)?>(.*?)</item>"), 1))
        .alias("position", "item"))
    return items.select(
        "doc_id", C("position").cast("int").alias("position"), "kind", "source", "fetched_at",
        strip_ws(F.coalesce(unwrap_cdata(element(C("item"), "link")), F.lit(""))).alias("link"),
        unwrap_cdata(element(C("item"), "title")).alias("title"),
        unwrap_cdata(element(C("item"), "description")).alias("description"),
        parse_rfc822(element(C("item"), "pubDate")).alias("pub_date"))


def parse_sitemap(docs: DataFrame) -> DataFrame:
    """One row per complete sitemap ``<url>`` entry: its loc and lastmod."""
    entries = docs.filter(C("kind") == "sitemap").select(
        "doc_id", "kind", "source", "fetched_at",
        F.posexplode(F.regexp_extract_all(C("body"), F.lit(r"(?s)<url(?:\s[^>]*)?>(.*?)</url>"), 1))
        .alias("position", "entry"))
    return entries.select(
        "doc_id", C("position").cast("int").alias("position"), "kind", "source", "fetched_at",
        strip_ws(F.coalesce(decode_entities(element(C("entry"), "loc")), F.lit(""))).alias("link"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("string").alias("description"),
        parse_iso8601(element(C("entry"), "lastmod")).alias("pub_date"))


def parse_feeds(docs: DataFrame) -> DataFrame:
    """RSS items and sitemap entries together, keyed by (doc_id, position), with the fetch time."""
    return parse_rss(docs).unionByName(parse_sitemap(docs))


def sitemap_links(docs: DataFrame) -> DataFrame:
    """Distinct (source, url) of ``Sitemap:`` lines in robots.txt bodies, any case, trimmed."""
    lines = docs.filter(C("kind") == "robots").select(
        "source", F.explode(F.regexp_extract_all(C("body"), F.lit(r"(?im)^[ \t]*sitemap:(.*)$"), 1)).alias("url"))
    return lines.select("source", strip_ws(C("url")).alias("url")).filter(C("url") != "").distinct()


def combine_feeds(feeds: DataFrame) -> DataFrame:
    """One row per link url: the RSS item if any carries it, else the sitemap entry.

    Among several RSS items (or sitemap entries) of one url, the one from the
    earliest fetched document wins (then lower doc_id and position).
    """
    rows = feeds.filter(C("link") != "").withColumn("_o", F.struct("fetched_at", "doc_id", "position"))

    def first_per_url(df: DataFrame) -> DataFrame:
        return df.groupBy(C("link").alias("url")).agg(F.min_by(F.struct("title", "pub_date"), C("_o")).alias("v"))

    rss = first_per_url(rows.filter(C("kind") == "rss")).select(
        "url", C("v.title").alias("title"), F.lit(None).cast("timestamp").alias("lastmod"), F.lit("rss").alias("origin"))
    sitemap = first_per_url(rows.filter(C("kind") == "sitemap")).join(rss.select("url"), "url", "left_anti").select(
        "url", F.lit(None).cast("string").alias("title"), C("v.pub_date").alias("lastmod"),
        F.lit("sitemap").alias("origin"))
    return rss.unionByName(sitemap)


# ---------------------------------------------------------------- pages
def extract_articles(docs: DataFrame, offset: str = MARKET_OFFSET) -> DataFrame:
    """Article fields from stored HTML pages; pages without an ``<article>`` or not ``.html`` are dropped.

    Scripts are removed before any extraction, so markup inside them is never
    content.  Body paragraphs end at ``</p>``, at the next ``<p>`` or at the end
    of the content block.
    """
    pages = docs.filter((C("kind") == "html") & C("url").endswith(".html") & C("body").rlike(r"<article[\s>]"))
    page = F.regexp_replace(C("body"), r"(?is)<script\b[^>]*>.*?(?:</script>|$)", "")
    article = F.regexp_extract(page, r"(?s)<article(?:\s[^>]*)?>(.*?)(?:</article>|$)", 1)
    h1 = node_text(F.coalesce(element(article, "h1"), F.lit("")))
    head_title = node_text(F.substring_index(F.coalesce(element(page, "title"), F.lit("")), " | ", 1))
    content = F.coalesce(by_class(article, "content", "div"), F.lit(""))
    paragraphs = F.regexp_extract_all(content, F.lit(r"(?s)<p(?:\s[^>]*)?>(.*?)(?=</p>|<p[\s>]|$)"), 1)
    body = collapse_ws(F.array_join(F.transform(paragraphs, node_text), " "))
    date_text = node_text(F.coalesce(by_class(article, "date", "span"), F.lit("")))
    return pages.select(
        "doc_id", "url",
        F.when(h1 != "", h1).otherwise(F.when(head_title != "", head_title)).alias("title"),
        node_text(by_class(article, "sapo")).alias("summary"),
        body.alias("body"),
        F.try_to_timestamp(F.concat(date_text, F.lit(" " + offset)), F.lit("dd/MM/yyyy HH:mm XXX")).alias("publish_time"),
        node_text(by_class(article, "author")).alias("author"))


# ---------------------------------------------------------------- article rows
def clean_text(c: Column) -> Column:
    """Null as '', NFC, tags removed, white space collapsed and trimmed, then symbols and emoji removed."""
    s = collapse_ws(strip_tags(nfc(F.coalesce(c, F.lit("")))))
    keep = "".join("\\" + ch for ch in KEPT_PUNCTUATION)
    return F.regexp_replace(s, rf"(?U)[^\p{{L}}\p{{N}}\s{keep}]", "")


def clean_articles(articles: DataFrame) -> DataFrame:
    return articles.select("url", "fetched_at", clean_text(C("title")).alias("clean_title"),
                           clean_text(C("content")).alias("clean_content"))


def publish_instant(raw: Column, fetched_at: Column, offset: str = MARKET_OFFSET) -> Column:
    """Instant of a raw publish-time text, or null when no form matches.

    Forms: ISO 8601 with an offset; ``DD/MM/YYYY HH:MM`` at the market offset;
    ``YYYY-MM-DD HH:MM:SS`` as UTC; ``N phút trước`` / ``N giờ trước`` (N
    minutes / hours before the fetch).
    """
    s = strip_ws(nfc(raw))
    iso = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"
    dmy = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"
    utc = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
    minutes = "(?i)^(\\d+)\\s*" + _nfc_literal("phút trước") + "$"
    hours = "(?i)^(\\d+)\\s*" + _nfc_literal("giờ trước") + "$"
    n_min = F.regexp_extract(s, minutes, 1).cast("long")
    n_hour = F.regexp_extract(s, hours, 1).cast("long")
    return (F.when(s.rlike(iso), F.try_to_timestamp(s))
            .when(s.rlike(dmy), F.try_to_timestamp(F.concat(s, F.lit(" " + offset)), F.lit("d/M/yyyy H:mm XXX")))
            .when(s.rlike(utc), F.try_to_timestamp(F.concat(s, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX")))
            .when(s.rlike(minutes), F.timestamp_add("MINUTE", -n_min, fetched_at))
            .when(s.rlike(hours), F.timestamp_add("HOUR", -n_hour, fetched_at)))


def normalize_time(articles: DataFrame, offset: str = MARKET_OFFSET) -> DataFrame:
    ts = publish_instant(C("publish_time"), C("fetched_at"), offset)
    return (articles.select("url", "fetched_at", ts.alias("publish_ts"))
            .withColumn("local_time", wall_time(C("publish_ts"), offset)))


def title_key(title: Column) -> Column:
    """Title compared for repeats: NFC, white space collapsed and trimmed, case kept."""
    return collapse_ws(nfc(title))


def dedup_articles(articles: DataFrame) -> DataFrame:
    """First row per url, then first row per title; rows without a title all stay.

    "First" is the order (fetched_at, url).  Both steps are ``min_by``
    aggregates, combined map-side, so a url or title fetched many times never
    sorts in one task.
    """
    cols = articles.columns
    order = F.struct("fetched_at", "url")
    per_url = (articles.groupBy("url").agg(F.min_by(F.struct(*cols), order).alias("r")).select("r.*"))
    keyed = per_url.withColumn("_t", title_key(C("title")))
    untitled = keyed.filter(C("_t").isNull()).drop("_t")
    titled = (keyed.filter(C("_t").isNotNull()).groupBy("_t")
              .agg(F.min_by(F.struct(*cols), order).alias("r")).select("r.*"))
    return titled.unionByName(untitled)


def recent_articles(deduped: DataFrame, as_of: str = "2025-12-31T17:00:00Z", within_days: int = 7,
                    per_source: int = 20, top_n: int = 100) -> DataFrame:
    """Newest articles with publish time in [as_of - within, as_of]: at most ``per_source`` per source, ``top_n`` overall."""
    end = F.lit(as_of).cast("timestamp")
    start = F.timestamp_add("DAY", F.lit(-within_days), end)
    timed = (deduped.withColumn("publish_ts", publish_instant(C("publish_time"), C("fetched_at")))
             .filter(C("publish_ts").isNotNull() & (C("publish_ts") >= start) & (C("publish_ts") <= end))
             .select("url", "source", "publish_ts"))
    order = [C("publish_ts").desc(), C("url").asc()]
    per = top_k(timed, ["source"], order, per_source, rank="_source_rank").drop("_source_rank")
    return top_k_global(per, order, top_n).select("rank", "url", "source", "publish_ts")


def topic_mentions(articles: DataFrame, pattern: str = "ngân hàng") -> DataFrame:
    """Per source: rows whose NFC, lower-cased title contains ``pattern`` and their distinct url keys."""
    needle = _nfc_literal(pattern).lower()
    hits = articles.filter(F.lower(nfc(C("title"))).contains(F.lit(needle)))
    return hits.groupBy("source").agg(F.count(F.lit(1)).alias("mentions"),
                                      F.count_distinct(url_key("url")).alias("articles"))


def keyword_counts(deduped: DataFrame, k: int = 50, min_length: int = 3) -> DataFrame:
    """The ``k`` most frequent title words of at least ``min_length`` characters."""
    w = deduped.select(F.explode(words(C("title"))).alias("word")).filter(F.length("word") >= min_length)
    counts = w.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return top_k_global(counts, [C("count").desc(), C("word").asc()], k).select("rank", "word", "count")


def ngrams(tokens: Column, n_min: int, n_max: int) -> Column:
    """Array of struct(n, phrase) for every run of ``n_min..n_max`` consecutive tokens."""
    empty = F.array().cast("array<int>")
    per_n = [F.transform(F.when(F.size(tokens) >= n, F.sequence(F.lit(0), F.size(tokens) - n)).otherwise(empty),
                         lambda i, n=n: F.struct(F.lit(n).alias("n"),
                                                 F.array_join(F.slice(tokens, i + 1, n), " ").alias("phrase")))
             for n in range(n_min, n_max + 1)]
    return F.flatten(F.array(*per_n))


def trending_ngrams(deduped: DataFrame, top_n: int = 20, n_min: int = 2, n_max: int = 5,
                    stop_words: list[str] = STOP_WORDS, min_length: int = 2) -> DataFrame:
    """Most frequent 2- to 5-word phrases of title plus description, stop words and short words removed."""
    text = F.concat(F.coalesce(C("title"), F.lit("")), F.lit(" "), F.coalesce(C("short_description"), F.lit("")))
    stops = F.array(*[F.lit(_nfc_literal(s)) for s in stop_words])
    tokens = deduped.select(words(text).alias("_w"))
    kept = F.filter(C("_w"), lambda t: (F.length(t) >= min_length) & ~F.array_contains(stops, t))
    grams = tokens.select(kept.alias("_w")).select(F.explode(ngrams(C("_w"), n_min, n_max)).alias("g")).select("g.*")
    counts = grams.groupBy("phrase", "n").agg(F.count(F.lit(1)).alias("count"))
    return (top_k_global(counts, [C("count").desc(), C("phrase").asc()], top_n)
            .select("rank", "phrase", C("n").cast("int").alias("n"), "count"))


def merge_articles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows as they are (is_new false) plus, per url key absent from the store, the earliest incoming row."""
    stored_keys = stored.select(url_key("url").alias("_k")).distinct()
    fresh = (incoming.withColumn("_k", url_key("url")).join(stored_keys, "_k", "left_anti")
             .groupBy("_k").agg(F.min_by(F.struct(*incoming.columns), F.struct("fetched_at", "url")).alias("r"))
             .select("r.*"))
    return (stored.withColumn("is_new", F.lit(False))
            .unionByName(fresh.withColumn("is_new", F.lit(True))))


def approx_distinct_urls(articles: DataFrame, lg_k: int = 14, offset: str = MARKET_OFFSET) -> DataFrame:
    """Rows and estimated distinct url keys per source and market-time fetch day.

    The estimate is a mergeable HLL sketch (``hll_sketch_agg``): each task
    builds partial sketches, so the shuffle carries sketches, not urls.  Small
    groups stay in the sketch's exact list mode.
    """
    return (articles.groupBy("source", market_date(C("fetched_at"), offset).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(url_key("url"), lg_k)).alias("distinct_urls")))
