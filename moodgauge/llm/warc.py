"""Web archives: write captures as WARC records, read them back and merge their indexes."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.session import stored

ENTRY = (
    "url_key string, captured_at string, page_id long, archive string, position long, url string, "
    "record_type string, payload_bytes long, payload_digest string, refers_to long"
)
RECORDS_PER_ARCHIVE = 50_000
# Merged entries that are passed on at once.
ENTRIES = 10_000
_HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")


def write_archives(
    pages: DataFrame, folder: str, captured_at: Column | None = None, min_revisit_bytes: int = 0,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) to gzipped archives.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the smallest page_id is stored as a response.  The others are
    revisits: they refer to it and leave out the payload.  A null html is an
    empty payload, a null url an empty target.  Repeated rows of a response
    are responses too; rows without page_id revisit an equal page that has one.
    ``captured_at`` gives the fetch time, by default the time of writing.
    Spark's text writer does the writing, so ``folder`` may be on any file
    system that Spark knows.
    """
    payload = F.coalesce("html", F.lit(""))
    taken = F.current_timestamp() if captured_at is None else captured_at
    rows = pages.select(
        F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"),
        F.date_format(F.to_utc_timestamp(taken, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), F.sha1(payload.cast("binary")).alias("digest"),
    )
    first = stored(
        pages.select(F.col("page_id").cast("long"), F.sha1(payload.cast("binary")).alias("digest"))
        .groupBy("digest").agg(F.min("page_id").alias("first")),
        "payloads",
    )
    size = F.octet_length("payload")
    revisit = (size >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    block = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", size.cast("string")),
        F.lit("\r\n"), F.when(revisit, "").otherwise(F.col("payload")),
    )
    identity = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", identity("page_id")),
        line("WARC-Date", F.coalesce("date", F.lit(""))),
        line("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32("digest"))),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", identity("first")),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
        )).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), F.col("block"),
    )
    (
        rows.join(first, "digest").withColumn("block", block).select(record.alias("record"))
        # Two line ends close a WARC record, so they are the writer's separator.
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", records_per_archive)
        .text(folder)
    )


def base32(digest: str) -> Column:
    """A column of 40 hex digits in base 32: every 5 hex digits make 4 letters."""
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in ``folder`` and return one index entry per record, in order of URL key and time.

    Payload sizes and digests are those of the full payload: taken from the
    stored bytes of a response, which must agree with its header, and from the
    headers of a revisit.  Each archive first gives a sorted run.  The runs are
    cut into ranges, and a range's slices merged; the ranges follow each other.
    """
    archives = spark.read.format("binaryFile").load(folder).select("path", "content")
    runs = stored(archives.mapInArrow(_read_runs, ENTRY), "index-runs")
    ranged = runs.repartitionByRange("url_key", "captured_at", "page_id", "archive", "position")
    return ranged.sortWithinPartitions("archive", "url_key", "captured_at", "page_id", "position").mapInArrow(_merge_range, ENTRY)


def _read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            with gzip.open(io.BytesIO(memoryview(content.as_buffer()))) as stream:
                yield _entries(sorted(read_records(stream, path.as_py().rsplit("/", 1)[-1]), key=_order))


def read_records(stream: io.BufferedIOBase, archive: str) -> Iterator[tuple]:
    """The index entry of each record of an archive's uncompressed stream."""
    while True:
        position = stream.tell()
        version = stream.readline()
        if not version:
            return
        if not version.startswith(b"WARC/"):
            raise ValueError(f"{archive} has no record at byte {position}")
        head = _headers(stream)
        block = io.BytesIO(stream.read(int(head[b"content-length"])))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record at byte {position} of {archive} has a wrong length")
        block.readline()
        size = int(_headers(block)[b"content-length"])
        digest, kind = head[b"warc-payload-digest"].decode().removeprefix("sha1:"), head[b"warc-type"].decode()
        if kind == "response":
            payload = block.read()
            if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"the record at byte {position} of {archive} is damaged")
        url = head[b"warc-target-uri"].decode("utf-8", "replace")
        yield (url_key(url), head[b"warc-date"].decode(), _page(head[b"warc-record-id"]), archive, position, url,
               kind, size, digest, _page(head.get(b"warc-refers-to", b"")))


def _headers(stream: io.BufferedIOBase) -> dict[bytes, bytes]:
    found = {}
    while match := _HEADER.match(stream.readline()):
        found[match[1].lower()] = match[2]
    return found


def _page(identity: bytes) -> int | None:
    number = identity.removeprefix(b"<urn:page:").removesuffix(b">")
    return int(number) if number else None


def url_key(url: str) -> str:
    """A URL's sort key: the host's labels from the top-level domain down, then path and query."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def _order(entry: tuple) -> tuple:
    """URL key, time, page (null first), archive and position."""
    return (*entry[:2], -1 if entry[2] is None else 0, entry[2] or 0, *entry[3:5])


def _entries(rows: Iterable[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 10
    kinds = [pa.int64() if part.endswith("long") else pa.string() for part in ENTRY.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [part.split()[0] for part in ENTRY.split(", ")]
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a range's slices of all runs, which arrive one after the other."""
    slices: dict[str, list[tuple]] = {}
    for batch in batches:
        for entry in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            slices.setdefault(entry[3], []).append(entry)
    merged = merge_runs(list(slices.values()))
    while rows := list(islice(merged, ENTRIES)):
        yield _entries(rows)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of entries by a loser tree: each step replays the matches of one run only."""
    if not runs:
        return
    rest = [iter(run) for run in runs]
    heads: list[tuple | None] = [next(run, None) for run in rest]
    keys = [(1,) if head is None else (0, *_order(head)) for head in heads]
    # The run that lost at each inner node; the overall winner is at 0.
    losers: list[int | None] = [None] * len(runs)

    def replay(winner: int) -> None:
        node = (winner + len(runs)) // 2
        while node:
            other = losers[node]
            if other is None:
                losers[node] = winner
                return
            if keys[other] < keys[winner]:
                losers[node], winner = winner, other
            node //= 2
        losers[0] = winner

    for run in range(len(runs)):
        replay(run)
    while (head := heads[losers[0]]) is not None:
        yield head
        run = losers[0]
        heads[run] = next(rest[run], None)
        keys[run] = (1,) if heads[run] is None else (0, *_order(heads[run]))
        replay(run)
