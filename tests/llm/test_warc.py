import base64
import gzip
import hashlib

from staylake.llm.warc import derive_records, digest, page_fields, page_responses, page_text, read_warc, write_warc

PAGE = """<!DOCTYPE html><html><head><title>A &amp; B</title><style>p{}</style></head><body>
<nav><a href="/x?a=1&amp;b=2">Go</a></nav><!-- <p>no</p> --><script>var t="</p>"; a < b</script>
<p>One <b>two</b>\nthree&nbsp;&lt;4&gt;<br>five<p>sechs ü</body></html>"""


def test_text_without_markup():
    assert page_text(PAGE) == "Go\nOne two three <4>\nfive\nsechs ü"
    assert page_text("") == "" and page_text("a < b <p") == "a < b <p"
    assert page_text("<!--" * 20_000) == "" and page_text("<" * 20_000 + "x") == "<" * 20_000 + "x"


def test_less_than_signs_and_quoted_values():
    assert page_text("if 1 < 2 and 3 > 2 then") == "if 1 < 2 and 3 > 2 then"
    assert page_text('<p title="a>b">x</p>') == "x" and page_text("<p title='>'>y<?php z ?><!doctype html>") == "y"
    assert page_text('<p title="open>x</p>') == "x"
    assert page_text("<a '" * 20_000).count("<a") == 20_000
    fields = page_fields('<title>1 < 2</title><a title="a>b href=no" href=/c>d</a><img alt src=\'e f\'></a>', "http://h.example/")
    assert fields == "title: 1 < 2\r\noutlink: http://h.example/c a/@href\r\noutlink: http://h.example/e f img/@src\r\n"


def test_pages_in_other_character_sets_keep_their_digest(spark, tmp_path):
    def record(kind, headers, block):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{len(block)}>\r\n{headers}Content-Length: {len(block)}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=%s\r\n\r\n"
    page = "<p>Gr\u00fc\u00dfe WARC/1.0\r\n\r\n</p>".encode("latin-1")
    given = "WARC-Payload-Digest: sha1:GIVEN\r\n"
    data = record("warcinfo", "", b"x") + record("response", "", http % b"iso-8859-1" + page) + \
        record("response", given, http % b"nonsense" + page)
    (tmp_path / "plain.warc").write_bytes(data)
    (tmp_path / "members.warc.gz").write_bytes(gzip.compress(data[:70]) + gzip.compress(data[70:]))
    records = read_warc(spark, str(tmp_path))
    assert records.count() == 6
    found = derive_records(records).where("warc_type = 'conversion'").collect()
    sums = sorted(r.headers["WARC-Source-Payload-Digest"] for r in found)
    assert sums == sorted([digest(page), "sha1:GIVEN"] * 2)
    assert sum(r.block == "Gr\u00fc\u00dfe WARC/1.0" for r in found) == 2


def test_records_link_to_their_response_and_survive_files(spark, tmp_path):
    rows = [(1, "http://a.example/p/", PAGE, "x"), (2, None, None, ""), (None, "http://b.example/", "a\r\n\r\nWARC/1.1 b", ""),
            (1, "http://a.example/p/", PAGE, "x"), (3, "http://[bad", '<a href="//[">q</a>', "")]
    responses = page_responses(spark.createDataFrame(rows, "page_id long, url string, html string, block string"), "2024-05-01T00:00:00Z")
    records = derive_records(responses).collect()
    assert len(records) == 2 * len(rows)
    source = {r.record_id: r for r in responses.collect()}
    for r in records:
        of = source[r.headers["WARC-Refers-To"]]
        payload = of.block.partition("\r\n\r\n")[2].encode()
        assert r.target_uri == of.target_uri and r.headers["WARC-Date"] == of.headers["WARC-Date"]
        assert r.headers["WARC-Source-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.headers["WARC-Block-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(r.block.encode()).digest()).decode()
    facts = next(r for r in records if r.warc_type == "metadata" and r.target_uri == "http://a.example/p/")
    assert facts.block == "title: A & B\r\noutlink: http://a.example/x?a=1&b=2 a/@href\r\n"
    assert facts.headers["WARC-Concurrent-To"] in {r.record_id for r in records if r.warc_type == "conversion"}

    path = str(tmp_path / "out")
    write_warc(responses.union(derive_records(responses)), path)
    assert sorted(map(str, read_warc(spark, path).collect())) == sorted(map(str, [*source.values(), source[records[0].headers["WARC-Refers-To"]], *records]))


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert derive_records(page_responses(none, "2024-05-01T00:00:00Z")).count() == 0
