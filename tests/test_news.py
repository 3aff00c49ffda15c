"""News operators: feed and page parsing on small built rows, term counts and de-duplication against Python."""

from __future__ import annotations

import re
import unicodedata
from datetime import datetime, timezone

import pandas as pd
import pytest

from tickerlake.operators import news as N

FEED_SCHEMA = "doc_id long, source string, kind string, url string, fetched_at timestamp, body string"
T0 = datetime(2025, 12, 20, tzinfo=timezone.utc)


def docs(spark, rows):
    return spark.createDataFrame([(i, "site.example", kind, url, T0, body) for i, (kind, url, body) in enumerate(rows)],
                                 FEED_SCHEMA)


def test_rss_items_cdata_entities_and_truncation(spark):
    # A made-up feed: one CDATA title, one escaped title, and a last item cut off mid-way.
    body = ("<rss><channel><item><title><![CDATA[ ABC: lãi & lỗ ]]></title><link>https://site.example/a.html</link>"
            "<pubDate>Thu, 24 Oct 2024 17:26:44 +0700</pubDate></item>"
            "<item><title>DEF &amp; GHI</title><link> https://site.example/b.html </link>"
            "<pubDate>Fri, 25 Oct 2024 07:30:35 +0700</pubDate></item>"
            "<item><title>cut off</title><link>https://site.example/c.html</li")
    got = N.parse_feeds(docs(spark, [("rss", "https://site.example/rss", body)])).orderBy("position").collect()
    assert [(r.position, r.title, r.link) for r in got] == [
        (0, "ABC: lãi & lỗ", "https://site.example/a.html"), (1, "DEF & GHI", "https://site.example/b.html")]
    assert got[0].pub_date == datetime(2024, 10, 24, 10, 26, 44)


def test_sitemap_entries_and_robots_lines(spark):
    sitemap = ("<urlset><url><loc>https://site.example/a.html</loc><lastmod>2024-10-24T10:26:44Z</lastmod></url>"
               "<url><loc>https://site.example/z.html</loc>")
    robots = "User-agent: *\nSitemap: https://site.example/sitemap.xml\n  sitemap:   https://site.example/news.xml  \n" \
             "SITEMAP: https://site.example/sitemap.xml\nDisallow: /admin/"
    d = docs(spark, [("sitemap", "https://site.example/s.xml", sitemap), ("robots", "https://site.example/robots.txt", robots)])
    entries = N.parse_feeds(d).collect()
    assert [(e.link, e.pub_date, e.title) for e in entries] == [
        ("https://site.example/a.html", datetime(2024, 10, 24, 10, 26, 44), None)]
    links = sorted(r.url for r in N.sitemap_links(d).collect())
    assert links == ["https://site.example/news.xml", "https://site.example/sitemap.xml"]


def test_rss_wins_over_sitemap(spark):
    rss = "<rss><item><title>From RSS</title><link>https://site.example/a.html</link></item></rss>"
    sitemap = ("<urlset><url><loc>https://site.example/a.html</loc><lastmod>2024-01-01T00:00:00Z</lastmod></url>"
               "<url><loc>https://site.example/b.html</loc><lastmod>2024-01-02T00:00:00Z</lastmod></url></urlset>")
    d = docs(spark, [("rss", "https://site.example/rss", rss), ("sitemap", "https://site.example/s.xml", sitemap)])
    got = {r.url: (r.origin, r.title, r.lastmod) for r in N.combine_feeds(N.parse_feeds(d)).collect()}
    assert got == {"https://site.example/a.html": ("rss", "From RSS", None),
                   "https://site.example/b.html": ("sitemap", None, datetime(2024, 1, 2))}


def test_article_extraction(spark):
    # A made-up page: a script holding '</p>', an unclosed paragraph and a page that is not an article.
    page = ("<html><head><title>ABC: tin | site</title><script>var s='</p>';</script></head><body>"
            "<article><h1 class=\"title\"></h1><span class=\"date\">08/06/2024 15:55</span>"
            "<p class=\"sapo\">tóm  tắt</p><div class=\"content\"><p>một hai<p>ba   bốn</p></div>"
            "<span class=\"author\">Lê Văn</span></article></body></html>")
    other = "<html><body><ul><li>list</li></ul></body></html>"
    d = docs(spark, [("html", "https://site.example/x/abc-1.html", page), ("html", "https://site.example/tag/x", other)])
    rows = N.extract_articles(d).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.title, r.summary, r.body, r.author) == ("ABC: tin", "tóm tắt", "một hai ba bốn", "Lê Văn")
    assert r.publish_time == datetime(2024, 6, 8, 8, 55)


def test_publish_time_forms(spark):
    fetched = datetime(2025, 8, 7, 14, 18, 16)
    raw = ["2025-05-23T15:44:47+07:00", "06/12/2025 02:23", "2025-01-27 17:50:34", "32 phút trước", "16 giờ trước",
           "yesterday", None]
    df = spark.createDataFrame([(f"u{i}", fetched, s) for i, s in enumerate(raw)],
                               "url string, fetched_at timestamp, publish_time string")
    got = {r.url: (r.publish_ts, r.local_time) for r in N.normalize_time(df).collect()}
    assert got["u0"][0] == datetime(2025, 5, 23, 8, 44, 47)
    assert got["u0"][1] == datetime(2025, 5, 23, 15, 44, 47)
    assert got["u1"][0] == datetime(2025, 12, 5, 19, 23)
    assert got["u2"][0] == datetime(2025, 1, 27, 17, 50, 34)
    assert got["u3"][0] == datetime(2025, 8, 7, 13, 46, 16)
    assert got["u4"][0] == datetime(2025, 8, 6, 22, 18, 16)
    assert got["u5"] == (None, None) and got["u6"] == (None, None)


def test_clean_text(spark):
    # Made-up text with decomposed accents, tags, emoji and symbols.
    title = unicodedata.normalize("NFD", "Giá  <b>tăng</b>\n mạnh 🚀 #1 (5%)!")
    df = spark.createDataFrame([("u", datetime(2025, 1, 1), title, None)],
                               "url string, fetched_at timestamp, title string, content string")
    r = N.clean_articles(df).first()
    assert r.clean_title == "Giá tăng mạnh  1 (5%)!" and r.clean_content == ""


@pytest.fixture(scope="module")
def articles(sf001):
    return pd.read_parquet(f"{sf001}/articles.parquet")


def python_dedup(articles: pd.DataFrame) -> pd.DataFrame:
    a = articles.sort_values(["fetched_at", "url"], kind="mergesort").drop_duplicates("url")
    key = a["title"].map(lambda t: None if t is None else " ".join(unicodedata.normalize("NFC", t).split()))
    titled = a[key.notna()].assign(_k=key[key.notna()]).drop_duplicates("_k").drop(columns="_k")
    return pd.concat([titled, a[key.isna()]])
