"""WARC archives of crawled pages, and one ordered index over many archives."""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import shared_folder, ship_package, shuffle_partitions, written

#: Largest payload in bytes and records per file: no file holds much more than 128 MB, but for single larger pages.
FILE_SIZES = ((1 << 16, 2000), (1 << 20, 128), (1 << 24, 8), (1 << 62, 1))
_CRLF = "\r\n"
_CAPTURE = ("url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long, "
            "payload_digest string, refers_to long, block string, file string, offset long, length long")
_FIELDS = [part.split(" ")[0] for part in _CAPTURE.split(", ")]
_KEY = _FIELDS.index("url_key"), _FIELDS.index("captured_at"), _FIELDS.index("file"), _FIELDS.index("offset")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a string's UTF-8 bytes in upper-case base 32: every five hex digits are four base-32 digits."""
    digest = F.sha1(payload.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, captured_at: str, least_bytes: int = 0) -> None:
    """Write one WARC 1.1 record per row of ``pages`` (page_id, url, html) into files.

    Pages of like size share files, fewer of them the larger they are, so that
    each file can be read whole.
    Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest page_id is a response and the others revisit it; a revisit
    has the response's HTTP header but no payload. Rows that repeat that
    page_id are responses too. A null html is an empty payload, and white space
    in a URL is percent-encoded, so no value can break a header. A null page_id
    or url is left out of the headers. Spark writes the files, so a lost task
    leaves no broken archive.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    sizes = pages.select(F.col("page_id").cast("long"), F.octet_length(payload).alias("bytes"), base32_sha1(payload).alias("digest"))
    first = sizes.where(F.col("bytes") >= least_bytes).groupBy(F.col("digest").alias("_digest")).agg(F.max("page_id").alias("first_id"))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
                        F.octet_length(payload).alias("bytes"), base32_sha1(payload).alias("digest"))
    older = sizes.join(first, F.col("digest") == F.col("_digest")).where("page_id < first_id or page_id is null and first_id is not null")
    older = older.groupBy(F.coalesce("page_id", F.lit(-1)).alias("_page"), F.col("digest").alias("_digest")).agg(F.max("first_id").alias("first_id"))
    older = written(older, shared_folder(pages.sparkSession), "revisits")  # few rows as a rule: then the pages stay where they are
    rows = rows.join(older, (F.coalesce("page_id", F.lit(-1)) == F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    revisit = F.col("first_id").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(_CRLF * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF)), F.lit(""))

    record = F.concat(
        F.lit(f"WARC/1.1{_CRLF}"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))),
        header("WARC-Target-URI", url), header("WARC-Date", F.lit(captured_at)),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">"))),
        F.when(revisit, f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{_CRLF}").otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{_CRLF}"),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit(_CRLF), block)
    largest, least = sizes.agg(F.max("bytes")).first()[0] or 0, 0
    for most, records in FILE_SIZES:
        if not least or largest >= least:
            part = rows.where(F.col("bytes").between(least, most - 1)).select(record.alias("value"))
            part.write.mode("append").option("lineSep", _CRLF * 2).option("maxRecordsPerFile", records).text(folder)
        least = most


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the right, without scheme, ``www.`` and fragment (com,example)/path?query)."""
    rest = re.sub(r"^[a-z][a-z0-9+.-]*://", "", url.strip(), flags=re.I).partition("#")[0]
    host, slash, path = rest.partition("/")
    host = re.sub(r"^www\d*\.", "", host.lower().rpartition("@")[2])
    return ",".join(reversed(host.split("."))) + ")" + (slash + path or "/") if host else ""


def parse_archive(content: bytes, file: str, payloads: bool = True) -> Iterator[tuple]:
    """Captures of an archive in file order, with their text if ``payloads``; each record's length header says where the next one starts."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode().split(_CRLF)
        if not version.startswith("WARC/"):
            raise ValueError(f"{file} has no record at byte {at}")
        head = dict(line.split(": ", 1) for line in lines)
        start, size = end + 4, int(head["Content-Length"])
        http, _, payload = content[start : start + size].partition(b"\r\n\r\n")
        held = int(re.search(rb"(?i)^content-length: (\d+)", http, re.M)[1])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response" and b32encode(sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{file} has a damaged payload at byte {at}")
        page, first = (re.fullmatch(r"<urn:page:(-?\d+)>", head.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
        url = head.get("WARC-Target-URI")
        yield (url_key(url or ""), re.sub(r"\D", "", head["WARC-Date"])[:14], int(page[1]) if page else None, url, head["WARC-Type"], held, digest,
               int(first[1]) if first else None, payload.decode() if payloads and head["WARC-Type"] == "response" else None, file, at, start + size + 4 - at)
        at = start + size + 4


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Captures of all archives in ``folder``, each file's own captures sorted by URL key and time.

    ``block`` holds the payload of responses if ``payloads`` is set.
    """
    ship_package(spark)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                found = sorted(parse_archive(content.as_py(), path.as_py(), payloads), key=_order)
                for a in range(0, len(found), 500):
                    yield _captures(found[a : a + 500])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInArrow(parse, _CAPTURE)


def _order(capture: tuple) -> tuple:
    return tuple(capture[i] for i in _KEY)


def _captures(rows: list[tuple]) -> pa.RecordBatch:
    columns = [list(c) for c in zip(*rows, strict=True)]
    types = [pa.int64() if part.endswith("long") else pa.string() for part in _CAPTURE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=_FIELDS)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: every inner node keeps the loser of its match.

    After the winner leaves, only the matches on its run's way to the root are
    played again, one comparison for each level.
    """
    k = len(runs)
    places = [0] * k

    def head(run: int) -> tuple:
        return (0, _order(runs[run][places[run]]), run) if places[run] < len(runs[run]) else (1, (), run)

    tree, heads = [-1] * k, [head(r) for r in range(k)]
    winners = [-1] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], tree[node] = (a, b) if heads[a] <= heads[b] else (b, a)
    best = winners[1] if k > 1 else 0
    while k and heads[best][0] == 0:
        yield runs[best][places[best]]
        places[best] += 1
        heads[best] = head(best)
        node = (best + k) // 2
        while node:
            if heads[tree[node]] < heads[best]:
                tree[node], best = best, tree[node]
            node //= 2


def capture_histories(captures: DataFrame) -> DataFrame:
    """All captures in one order: by URL key, then time, over the partitions from first to last.

    Each archive is a sorted run. Key ranges are merged side by side, each by a
    loser tree over the runs that reach into it. A URL with very many captures
    is split by time and place in its archive. ``captures`` is written once, as
    the ranges are chosen from a sample of its keys.
    """
    spark = captures.sparkSession
    runs = written(captures, shared_folder(spark), "captures")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.setdefault(row[_FIELDS.index("file")], []).append(row)
        for run in held.values():
            run.sort(key=_order)  # already in order unless the shuffle fetched its blocks in another one
        out = []
        for capture in merge_runs(list(held.values())):
            out.append(capture)
            if len(out) == 1000:
                yield _captures(out)
                out = []
        if out:
            yield _captures(out)

    return runs.repartitionByRange(shuffle_partitions(spark), "url_key", "captured_at", "file", "offset").mapInArrow(merge, _CAPTURE)
