"""Records derived from archived responses: identifiers, metadata fields and text, on made-up pages."""

from __future__ import annotations

import gzip
from types import SimpleNamespace

import pytest

from hopline.llm import storage, warc


def test_tags_end_after_quoted_values():
    assert warc.plain_text("""<p title='a>b'>x</p><a href="c>d" id=1>y</a> 5 < 6 <br/>z<!doctype html>""") == "x\ny 5 < 6\nz"
    assert warc.plain_text("""<script src="a>b">hidden</script>w<img alt=5">v<p title="open>x</p>y""") == "wv\nx\ny"
    assert warc.plain_text("<title data-a='>'>T</title>" + "<" * 5000 + "p>") == "T\n" + "<" * 4999


def test_response_heads_become_fields():
    head = "HTTP/1.1 404 Not Found\r\nX-A: 1\r\n more\r\nx-a: 2\r\nbroken line\r\nEmpty:\r\n\r\n"
    assert warc.http_fields(head) == {"http-status": "404 Not Found", "http-header-x-a": "1 more, 2", "http-header-empty": ""}
    assert warc.http_fields("") == {}


def test_known_identifiers_are_referred_to(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>One"), (2, "http://b.example/", None)], "page_id long, url string, html string")
    known = "CASE WHEN key = 1 THEN '<urn:uuid:00000000-0000-0000-0000-00000000000a>' END AS record_id"
    rows = warc.derive(warc.responses_of_pages(pages).selectExpr("*", known), f"{tmp_path}/warc").collect()
    assert {r.refers_to for r in rows if r.key == 1} == {"<urn:uuid:00000000-0000-0000-0000-00000000000a>"}
    assert len({r.refers_to for r in rows if r.key == 2}) == 1
    for row in rows:
        with open(row.file, "rb") as file:
            file.seek(row.offset)
            head, _, block = gzip.decompress(file.read(row.size)).decode().partition("\r\n\r\n")
        assert f"WARC-Refers-To: {row.refers_to}" in head
        if row.record_type == "metadata":
            lines = block.removesuffix("\r\n\r\n").splitlines()
            assert "http-status: 200 OK" in lines and all(": " in line for line in lines)


def test_stores_are_found_by_the_names_spark_uses(monkeypatch):
    with pytest.raises(ValueError, match="wasbs://box@a.example/x"):
        storage.open_store("wasbs://box@a.example/x")
    monkeypatch.setattr(storage, "FileSystem", SimpleNamespace(from_uri=lambda uri: uri))
    assert storage.open_store("s3a://bucket/x") == "s3://bucket/x" and storage.open_store("/x") == "/x"
