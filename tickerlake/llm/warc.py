"""Web captures as WARC archives, and one ordered index over all of them.

Pages are written as WARC/1.1 records by Spark's text writer, one gzip file per
task: a payload seen before becomes a revisit record that refers to the page
holding it.  Reading an archive back gives a run of captures in the order of
URL key and time; the runs are merged into one globally ordered capture history
by a tournament of losers, range by range of the URL keys.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.stage import staged

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
FILE_BYTES = 32_000_000
PIECE = 1 << 20


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a value in upper-case base 32."""
    digits = F.sha1(data)

    def letter(i: Column) -> Column:
        part = F.conv(F.substring(digits, F.floor(i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
        return F.substring(F.lit(BASE32), F.floor(part / F.pow(F.lit(32), 3 - i % 4)).cast("int") % 32 + 1, F.lit(1))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), letter), "")


def url_key(url: Column) -> Column:
    """A URL's sort key: host names from the right, without scheme, www, port and fragment, then path and query, in lower case."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "#.*$", ""), "^[a-z][a-z0-9+.-]*://(www\\.)?", "")
    host = F.regexp_replace(F.regexp_extract(plain, "^[^/?]*", 0), ":[0-9]+$", "")
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), ","), F.lit(")"), F.regexp_replace(plain, "^[^/?]*", ""))


def write_archives(pages: DataFrame, folder: str, captured_at: Column) -> None:
    """Write every page as a WARC record under ``folder``.

    Of pages with equal payloads the one with the largest page_id is written in
    full; the others are revisits without payload.  A null html is an empty
    payload, a null url an empty address.  ``captured_at`` is the time of
    capture as text in UTC, like 2025-01-31T12:00:00Z.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"), captured_at.alias("at"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html")))
    marks = staged(rows.select("page_id", "digest", F.octet_length("html").cast("long").alias("bytes")), "digests")
    files = max(1, -(-(marks.agg(F.sum("bytes")).first()[0] or 0) // FILE_BYTES))
    holders = marks.groupBy("digest").agg(F.max("page_id").alias("holder"))
    marks = marks.select("page_id", "digest").distinct().join(holders, "digest")
    # Both sides are dealt alike, so the pages move once, and each task of the join writes an archive.
    key = ["page_id", "digest"]
    rows = rows.repartition(files, *key).join(marks.repartition(files, *key), key, "left")
    full = F.coalesce(F.col("holder") == F.col("page_id"), F.lit(True))
    payload = F.when(full, F.col("html")).otherwise("")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(full, "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.regexp_replace("url", "[\\r\\n]", ""), F.lit("\r\nWARC-Date: "), F.col("at"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(full, "").otherwise(F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
            F.col("holder").cast("string"), F.lit(">"))),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.octet_length(payload)).cast("string"), F.lit("\r\n\r\n"))
    rows.select(F.concat(head, http, payload).alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset in the uncompressed archive, header fields, block) of every record of a gzip WARC file, read as a stream.

    The file may be one gzip member or many, as where each record is one of its own.
    """
    unzip, held, start, at = zlib.decompressobj(31), bytearray(), 0, 0

    def more() -> bool:
        nonlocal at, unzip
        if at >= len(data):
            return False
        piece = data[at:at + PIECE]
        held.extend(unzip.decompress(piece))
        at += len(piece)
        if unzip.eof:
            at, unzip = at - len(unzip.unused_data), zlib.decompressobj(31)
        return True

    while True:
        while (end := held.find(b"\r\n\r\n")) < 0 and more():
            pass
        if end < 0:
            return
        lines = bytes(held[:end]).decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        length = int(fields["Content-Length"])
        while len(held) < end + 4 + length + 4 and more():
            pass
        yield start, fields, bytes(held[end + 4:end + 4 + length])
        used = end + 4 + length + 4
        del held[:used]
        start += used


CAPTURE = ("url string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, archive string, offset long")
FIELDS = [column.split()[0] for column in CAPTURE.split(", ")]


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of every archive under ``folder``, with the URL's sort key.

    A response's payload is hashed again and must match the record's digest.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                name = path.as_py().rsplit("/", 1)[-1]
                rows = []
                for offset, fields, block in records(content.as_py()):
                    http, payload = block.split(b"\r\n\r\n", 1)
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    kind = fields["WARC-Type"]
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"{name}: the payload at {offset} doesn't match its digest")
                    length = int(http.rsplit(b"Content-Length: ", 1)[1])
                    rows.append((fields["WARC-Target-URI"], fields["WARC-Date"], _number(fields["WARC-Record-ID"]), length, digest, kind,
                                 _number(fields.get("WARC-Refers-To")), name, offset))
                columns = list(zip(*rows, strict=True)) or [[]] * 9
                kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=FIELDS)

    return files.select("path", "content").mapInArrow(parse, CAPTURE).withColumn("url_key", url_key(F.col("url")))


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs by a loser tree: each inner node keeps the loser of its match, so a step costs one path to the root."""
    end = (True,)
    heads = [(False, *item) if (item := next(run, None)) is not None else end for run in runs]
    k = len(runs)
    losers = [-1] * max(k, 1)

    def play(leaf: int) -> int:
        winner, node = leaf, (leaf + k) // 2
        while node > 0:
            if losers[node] < 0:
                losers[node] = winner
                return -1
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        return winner

    top = -1
    for leaf in range(k):
        if (winner := play(leaf)) >= 0:
            top = winner
    while k and heads[top] != end:
        yield heads[top][1:]
        item = next(runs[top], None)
        heads[top] = (False, *item) if item is not None else end
        top = play(top)


def ordered_history(captures: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and page_id, over the partitions one after another.

    Each task takes a range of that order, in which every archive's captures
    form one sorted run, and merges the runs.
    """
    order = ["url_key", "captured_at", "page_id", "archive", "offset"]
    ranged = captures.repartitionByRange(*order).sortWithinPartitions("archive", *order)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held)
        columns = [rows.column(name).to_pylist() for name in order]
        columns[2] = [-1 if page is None else page for page in columns[2]]
        keys = list(zip(*columns, range(len(rows)), strict=True))
        cuts = [i for i in range(len(keys)) if i == 0 or keys[i][3] != keys[i - 1][3]]
        runs = [iter(keys[a:b]) for a, b in zip(cuts, [*cuts[1:], len(keys)], strict=True)]
        yield from rows.take([key[-1] for key in merge_runs(runs)]).combine_chunks().to_batches()

    return ranged.mapInArrow(merge, ranged.schema)
