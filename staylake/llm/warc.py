"""WARC derivatives: metadata and plain-text records from captured web pages.

Each response gives two records.  The metadata record lists the page's title and
links; the conversion record holds its text without markup.  Both name the response
in ``WARC-Refers-To``, keep its target, date and other source headers, and carry
SHA-1 digests, the response's payload digest included, so that a text can always be
traced to the bytes it came from.  Record ids follow from the response's id, so a
second run writes the same ones.

Records are rows until :func:`write_warc` saves them as WARC 1.1 files.  A null page
counts as empty and still gives both records; a null URL leaves its header out.
Repeated responses give repeated records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import urljoin

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = "record_id string, warc_type string, target_uri string, headers map<string,string>, block string"

_SKIP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
# A tag begins with a letter, "/", "!" or "?"; its quoted values may hold ">".
_TAG = re.compile(r"<(?=[a-zA-Z/!?])[/!?]?([a-zA-Z][a-zA-Z0-9]*)?(?:(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>|[^<>]*+>)")
_ATTRIBUTE = re.compile(r"([^\s=/<>\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s<>\"']+))")
_LINKING = frozenset("a img link script iframe".split())
_SPACES = re.compile(r"[^\S\n]+")
_INLINE = frozenset("a abbr b bdi bdo cite code dfn em font i kbd mark q s samp small span strong sub sup u var".split())


def page_text(page: str) -> str:
    """Visible text of a page, one line for each block of its layout."""
    page = _SKIP.sub(" ", re.sub(r"<head\b.*?(?:</head\s*>|(?=<body\b)|\Z)", " ", page, count=1, flags=re.I | re.S))
    page = html.unescape(_TAG.sub(lambda m: "" if m[1].lower() in _INLINE else "\n", page.replace("\n", " ")))
    lines = (_SPACES.sub(" ", line).strip() for line in page.split("\n"))
    return "\n".join(line for line in lines if line)


def page_fields(page: str, url: str | None) -> str:
    """Title and links of a page as ``application/warc-fields``."""
    one_line = lambda s: " ".join(html.unescape(s).split())
    title, links = None, []
    page = _SKIP.sub(lambda m: m[0][:m[0].find(">") + 1] if m[1] else "", page)
    for tag in _TAG.finditer(page):
        name = (tag[1] or "").lower()
        if name == "title" and title is None and tag[0][1] != "/":
            title = f"title: {one_line(re.split('<(?=[a-zA-Z/!?])', page[tag.end():], maxsplit=1)[0])}"
        if name not in _LINKING or tag[0][1] == "/":
            continue
        found = ((a[1].lower(), a[2] or a[3] or a[4] or "") for a in _ATTRIBUTE.finditer(tag[0]))
        attribute, link = next(((a, v) for a, v in found if a in ("href", "src")), (None, ""))
        if attribute is None:
            continue
        try:
            link = urljoin(url or "", html.unescape(link))
        except ValueError:  # not a valid address; keep it as written
            pass
        links.append(f"outlink: {one_line(link)} {name}/@{attribute}")
    return "".join(f + "\r\n" for f in ([title] if title is not None else []) + links)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_responses(pages: DataFrame, date: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Response records for a table of captured pages; ids follow from page id and URL."""
    md5 = F.md5(F.concat_ws(" ", F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.coalesce(F.col(url_col), F.lit(""))))
    record = F.concat(F.lit("<urn:uuid:"), F.regexp_replace(md5, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"),
                     F.coalesce(F.col(html_col), F.lit("")))
    return pages.select(record.alias("record_id"), F.lit("response").alias("warc_type"), F.col(url_col).alias("target_uri"),
                        F.create_map(F.lit("WARC-Date"), F.lit(date), F.lit("Content-Type"),
                                     F.lit("application/http; msgtype=response")).alias("headers"), block.alias("block"))


def _derived(record_id: str | None, uri: str | None, headers: dict[str, str], block: str) -> list[tuple]:
    """The metadata and conversion records of one response."""
    http, _, page = block.partition("\r\n\r\n")
    source = {k: v for k, v in headers.items() if v is not None and k.lower() not in (
        "content-type", "content-length", "warc-block-digest", "warc-payload-digest", "warc-refers-to", "warc-concurrent-to")}
    given = next((v for k, v in headers.items() if k.lower() == "warc-payload-digest"), None)
    source |= {"WARC-Refers-To": record_id or "", "WARC-Source-Payload-Digest": given or digest(page.encode())}
    kind = re.search(r"^content-type:\s*([^\r\n]*)", http, re.I | re.M)
    if kind:
        source["WARC-Source-Content-Type"] = kind[1].strip()
    ids = {t: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {t}')}>" for t in ("metadata", "conversion")}
    out = []
    for warc_type, content_type, text in (("metadata", "application/warc-fields", page_fields(page, uri)),
                                          ("conversion", "text/plain; charset=utf-8", page_text(page))):
        own = {"Content-Type": content_type, "WARC-Block-Digest": digest(text.encode())}
        if warc_type == "metadata":
            own["WARC-Concurrent-To"] = ids["conversion"]
        out.append((ids[warc_type], warc_type, uri, list((source | own).items()), text))
    return out


def derive_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records for every response; other record types give none."""
    columns = ["record_id", "target_uri", "headers", "block"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.map_(pa.string(), pa.string())
        for batch in batches:
            for some in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = [r for one in zip(*(some.column(i).to_pylist() for i in range(4)))
                        for r in _derived(one[0], one[1], dict(one[2] or ()), one[3] or "")]
                arrays = [pa.array(c, kinds if i == 3 else pa.string()) for i, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays(arrays, ["record_id", "warc_type", "target_uri", "headers", "block"])

    return records.where("warc_type = 'response'").select(*columns).mapInArrow(run, RECORDS)


def write_warc(records: DataFrame, path: str) -> None:
    """Save records as gzipped WARC files, one per partition."""
    length = F.octet_length(F.coalesce("block", F.lit("")))
    line = lambda k, v: F.concat(k, F.lit(": "), v, F.lit("\r\n"))
    named = F.array_join(F.transform(F.map_entries("headers"), lambda e: line(e.key, e.value)), "")
    head = F.concat(F.lit("WARC/1.1\r\n"), line(F.lit("WARC-Type"), F.col("warc_type")),
                    line(F.lit("WARC-Record-ID"), F.col("record_id")),
                    F.coalesce(line(F.lit("WARC-Target-URI"), F.col("target_uri")), F.lit("")), named,
                    line(F.lit("Content-Length"), length.cast("string")), F.lit("\r\n"))
    # Two line breaks end every record, as the text writer's separator does.
    records.select(F.concat(head, F.coalesce("block", F.lit(""))).alias("value")) \
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _decoded(warc_type: str, headers: dict[str, str], block: bytes) -> str:
    """A record's block as text, by the character set that a response names, else UTF-8.

    A response whose bytes would be lost that way gets their digest, unless it came with one.
    """
    head, gap, payload = block.partition(b"\r\n\r\n")
    kind = re.search(rb"^content-type:[^\r\n]*charset=\"?([\w.:-]+)", head, re.I | re.M) if warc_type == "response" else None
    try:
        text = (head + gap).decode("utf-8", "replace") + payload.decode(kind[1].decode() if kind else "utf-8", "replace")
    except LookupError:  # a character set that nobody knows
        text = block.decode("utf-8", "replace")
    if warc_type == "response" and text.encode() != block:
        headers.setdefault("WARC-Payload-Digest", digest(payload))
    return text


def read_records(file: BinaryIO) -> Iterator[tuple]:
    """The records of one unpacked WARC file, one after the other."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        headers = {}
        while (line := file.readline().strip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name] = value.strip()
        block = file.read(int(headers.pop("Content-Length")))
        record_id, kind, uri = (headers.pop(k, None) for k in ("WARC-Record-ID", "WARC-Type", "WARC-Target-URI"))
        text = _decoded(kind, headers, block)
        yield record_id, kind, uri, list(headers.items()), text


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files, plain or gzipped.

    Spark deals out the files' paths, and each task reads its files record by record, so an
    archive may be larger than a worker's memory.  Paths are opened by Arrow's file systems.
    """
    types = [pa.map_(pa.string(), pa.string()) if k == 3 else pa.string() for k in range(5)]
    names = ["record_id", "warc_type", "target_uri", "headers", "block"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch.column(0).to_pylist()):
            system, name = FileSystem.from_uri(uri)
            with system.open_input_file(name) as stored:
                packed = stored.read(2) == b"\x1f\x8b"
                stored.seek(0)
                records = read_records(gzip.open(stored) if packed else io.BufferedReader(stored))
                while some := _some_records(records):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names)

    return spark.read.format("binaryFile").load(path).select("path").mapInArrow(run, RECORDS)


def _some_records(records: Iterator[tuple], characters: int = 4_000_000) -> list[tuple]:
    """The next records, about so many characters of them."""
    some: list[tuple] = []
    while characters > 0 and (record := next(records, None)):
        some.append(record)
        characters -= len(record[4])
    return some


def page_derivatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metadata and conversion records of every captured page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return derive_records(page_responses(pages, date="2024-01-01T00:00:00Z"))
