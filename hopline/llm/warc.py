"""Metadata and plain-text records derived from the responses of a web archive."""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm.storage import open_store

# The rest of a tag after its name. A quoted attribute value may hold ">".
_REST = r"""\b(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+>"""
_HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|template|noscript){_REST}.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(
    "</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|title|tr|ul)" + _REST, re.I
)
_TAG = re.compile(rf"</?[a-zA-Z][a-zA-Z0-9:-]*{_REST}|<![^>]*>")
_TITLE = re.compile(rf"<title{_REST}(.*?)</title\s*>", re.S | re.I)


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: str) -> str:
    """A record identifier that depends only on its parts, so a repeated task gives the same one."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(10).join(parts))}>"


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block, without scripts, styles and comments."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page))))
    return "\n".join(line for line in (" ".join(part.split()) for part in text.split("\n")) if line)


def record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One WARC/1.1 record; headers without a value are left out, line ends in values become spaces."""
    lines = {"WARC-Type": kind, **headers, "WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    head = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in lines.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def http_fields(head: str) -> dict[str, str]:
    """The status and headers of an HTTP response head as fields; folded lines belong to the line before."""
    status, _, headers = re.sub(r"\r?\n[ \t]+", " ", head).partition("\n")
    fields = {"http-status": " ".join(status.split()[1:])} if status.upper().startswith("HTTP/") else {}
    for line in headers.split("\n"):
        name, colon, value = line.partition(":")
        if colon and name.strip():
            name = f"http-header-{name.strip().lower()}"
            fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return fields


def responses_of_pages(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Stored pages as responses: ``key, uri, date, http_headers, payload``.

    Pages without a recorded response head get the least one that describes their payload.
    """
    payload: Column = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.length(payload), F.lit("\r\n\r\n"))
    return pages.select(F.col("page_id").alias("key"), F.col("url").alias("uri"), F.lit(date).alias("date"), head.alias("http_headers"), payload.alias("payload"))


def derive(responses: DataFrame, folder: str) -> DataFrame:
    """Write a metadata and a conversion record for each response; returns one row per record.

    Both records name the response in ``WARC-Refers-To`` and keep its target, its date and
    its payload's digest; the metadata record also holds its HTTP headers, title and text length. Each task writes
    one ``.warc.gz`` file below ``folder``, a gzip member per record, so ``file``, ``offset`` and
    ``size`` give access to a single record. Files of tasks that failed are not listed.

    Responses need ``key, uri, date, http_headers`` and ``payload``; other columns are ignored, but for
    ``record_id``, the identifier each response has in its own archive. Where that is missing or NULL, one is
    made from the key, the target and the payload. A NULL payload is empty and gives an empty text; a header whose value is NULL is left out. Repeated
    responses give repeated records with the same identifiers. No responses give no file.
    """

    open_store(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = f"{folder}/derived-{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            rows = []
            for key, uri, date, http, payload, known in zip(*(column for column in batch.columns)):
                key, uri, date, http, payload = key.as_py(), uri.as_py(), date.as_py(), http.as_py() or "", payload.as_py() or b""
                page, source = payload.decode("utf-8", "replace"), digest(payload)
                response = known.as_py() or record_id("response", str(key), uri or "", source)
                text = plain_text(page)
                title = _TITLE.search(page)
                facts = {"title": plain_text(title[1]) if title else None, "text-length": str(len(text)), "source-digest": source, **http_fields(http)}
                fields = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in facts.items() if v is not None)
                blocks = {
                    "metadata": ("application/warc-fields", fields.encode("utf-8", "replace")),
                    "conversion": ("text/plain", text.encode("utf-8", "replace")),
                }
                for kind, (content, block) in blocks.items():
                    own = record_id(kind, response)
                    headers = {
                        "WARC-Record-ID": own,
                        "WARC-Refers-To": response,
                        "WARC-Target-URI": uri,
                        "WARC-Date": date,
                        "WARC-Source-Digest": source,
                        "Content-Type": content,
                    }
                    if out is None:
                        fs, at = open_store(path)
                        fs.create_dir(at.rpartition("/")[0], recursive=True)
                        out = fs.open_output_stream(at, compression=None)  # members are compressed one by one
                    member, offset = gzip.compress(record(kind, headers, block), 5, mtime=0), out.tell()
                    out.write(member)
                    rows.append((key, kind, own, response, uri, source, digest(block), len(block), path, offset, len(member)))
            columns = list(zip(*rows)) if rows else [[]] * 11
            types = [batch.schema.types[0], *[pa.string()] * 6, pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
        if out is not None:
            out.close()

    names = ["key", "record_type", "record_id", "refers_to", "target_uri", "source_digest", "block_digest", "length", "file", "offset", "size"]
    fields = [f"key {dict(responses.dtypes)['key']}", *(f"{n} {'long' if n in ('length', 'offset', 'size') else 'string'}" for n in names[1:])]
    known = F.col("record_id") if "record_id" in responses.columns else F.lit(None)
    return responses.select("key", "uri", "date", "http_headers", "payload", known.cast("string")).mapInArrow(write, ", ".join(fields))
