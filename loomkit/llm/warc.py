"""Web archives (WARC 1.0): writing, indexing, and reading chosen records by byte range.

Records are written by Spark's text writer, so archives appear whole or not at
all on any file system Spark writes to.  Reading starts with an index of where each
record lies; the chosen records of one stretch of a file are then fetched
together in few reads.
"""

from __future__ import annotations

import hashlib
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.row_marks import FILE, ROW, rows_at, with_places
from loomkit.operators import stage
from loomkit.operators.joins import DEFAULT_MAX_BROADCAST_BYTES
from loomkit.session import scratch_path

LEAST_REVISIT_BYTES = 100  # shorter payloads are stored again rather than referred to
STRETCH_BYTES = 4 << 20  # of a file that one row of the read plan covers
GAP_BYTES = 64 << 10  # unwanted bytes that are read along rather than skipped
END = "\r\n\r\n"

INDEX = ("path string, offset bigint, length bigint, record_type string, page_id bigint, refers_to bigint, "
         "url string, payload_digest string")
RECORDS = ("page_id bigint, record_type string, refers_to bigint, url string, payload_digest string, "
           "payload_bytes bigint, payload binary")


def write_archives(pages: DataFrame, path: str, max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) to new archives in ``path``.

    Of pages with the same payload of at least ``LEAST_REVISIT_BYTES`` bytes, the
    one with the smallest ``page_id`` is stored and the others refer to it; rows
    that repeat that ``page_id`` are stored too.  A NULL ``html`` is an empty
    payload; a NULL ``page_id`` can refer to others but is never referred to.
    Payloads aren't shuffled: stored pages are written as they are scanned, and
    revisits, which need no payload, go to archives of their own.
    """
    html = F.coalesce("html", F.lit(""))
    pages = with_places(pages.select(F.col("page_id").cast("bigint"), "url", "html"))
    pages = pages.withColumn("html", html).withColumn("digest", F.sha2(html, 256)).withColumn("bytes", F.octet_length(html))
    known = stage(pages.drop("html"), "page_digests")
    copied = known.where(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    first = copied.where("n > 1 and refers_to is not null").drop("n")
    revisits = stage(known.join(first, "digest").where("not page_id <=> refers_to"), "revisits")
    stored = rows_at(pages, known.join(revisits, [FILE, ROW], "left_anti"), max_broadcast_bytes)
    _write_records(stored.withColumn("refers_to", F.lit(None).cast("bigint")), f"{path}/responses")
    _write_records(revisits.withColumn("html", F.lit("")), f"{path}/revisits")


def _write_records(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``page_id, url, html, digest, bytes, refers_to``."""

    def line(name: str, value):
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def identity(page_id):
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    revisited = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.col("html"))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(revisited, "revisit").otherwise("response")),
        line("WARC-Record-ID", identity(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", url), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("WARC-Refers-To", F.when(revisited, identity(F.col("refers_to")))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    pages.select(record.alias("value")).write.option("lineSep", END).text(path)


def _open(path: str):
    """A file of any store that Arrow reaches, by the path Spark gives it."""
    uri = re.sub(r"^s3[an]://", "s3://", re.sub(r"^file:/+", "file:///", path))
    store, name = fs.FileSystem.from_uri(uri)
    return store.open_input_file(name)


def _headers(lines: Iterator[bytes]) -> dict[str, str]:
    found = {}
    for text in lines:
        if not text.strip():
            break
        name, _, value = text.decode().partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _page_id(identity: str | None) -> int | None:
    digits = (identity or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _index_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in INDEX.split(", ")]
    for batch in batches:
        for path in batch["path"]:
            rows = []
            with _open(path) as raw:
                file, at, size = io.BufferedReader(raw, 1 << 20), 0, raw.size()
                while at < size:
                    file.seek(at)
                    head = _headers(iter(file.readline, b""))
                    length = file.tell() - at + int(head["content-length"])
                    rows.append((path, at, length, head["warc-type"], _page_id(head["warc-record-id"]),
                                 _page_id(head.get("warc-refers-to")), head.get("warc-target-uri"),
                                 head["warc-payload-digest"].removeprefix("sha256:")))
                    at += length + len(END)
                    if len(rows) >= 50_000:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows = []
            yield pd.DataFrame(rows, columns=names, dtype=object)


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """Where each record of the archives in ``path`` lies: its file, offset, length, URL and digest.

    Workers read the headers and step over the payloads; one file is one task's work.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = files.where("length > 0").select("path")  # lists the files, without their content
    return files.repartition(4 * spark.sparkContext.defaultParallelism).mapInPandas(_index_files, INDEX)


def _read_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, wanted in zip(batch["path"], batch["wanted"]):
            with _open(path) as file:
                for records in _runs(wanted):
                    start = records[0]["offset"]
                    data = file.read_at(max(r["offset"] + r["length"] for r in records) - start, start)
                    yield pd.DataFrame([_record(r, data, start) for r in records],
                                       columns=[c.split()[0] for c in RECORDS.split(", ")], dtype=object)


def _runs(wanted) -> Iterator[list]:
    """Records in the order of their offsets, together where the gaps between them are small."""
    run: list = []
    for r in wanted:
        if run and r["offset"] > run[-1]["offset"] + run[-1]["length"] + GAP_BYTES:
            yield run
            run = []
        run.append(r)
    yield run


def _record(at, data: bytes, start: int) -> tuple:
    record = data[at["offset"] - start : at["offset"] - start + at["length"]]
    _, _, block = record.partition(b"\r\n\r\n")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(_headers(iter(http.split(b"\r\n")[1:]))["content-length"])
    if at["record_type"] == "revisit":
        payload = None
    elif len(payload) != size or hashlib.sha256(payload).hexdigest() != at["payload_digest"]:
        raise ValueError(f"the record of page {at['page_id']} is damaged")
    return at["page_id"], at["record_type"], at["refers_to"], at["url"], at["payload_digest"], size, payload


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` point to, with their payloads (NULL for revisits).

    Payloads are checked against their digests; a damaged record raises.
    """
    place = F.struct("offset", "length", "record_type", "page_id", "refers_to", "url", "payload_digest")
    stretch = F.floor(F.col("offset") / STRETCH_BYTES)
    wanted = index.groupBy("path", stretch.alias("stretch")).agg(F.array_sort(F.collect_list(place)).alias("wanted"))
    return wanted.select("path", "wanted").mapInPandas(_read_stretches, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive ``pages``, read all archives back, and return what each record holds."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    records = read_records(stage(index_archives(spark, path), "archive_index"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
