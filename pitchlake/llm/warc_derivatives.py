"""WARC derivatives: metadata and plain-text conversion records from stored responses.

A web archive keeps each response as a record with headers and the HTTP message. For every response this
builds a ``metadata`` record (title, language, links, and the response's HTTP and WARC headers) and a
``conversion`` record (its plain text). Both name the response in ``WARC-Refers-To``, keep its target URI, date
and payload digest, and carry SHA-1 digests of their own blocks. Rows hold whole records, so Spark derives, filters and writes them without order or shuffle.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

VERSION = "WARC/1.1"
DATE = "1970-01-01T00:00:00Z"  # of pages that come without the time of their capture
# The parts of a head go one by one, as its end tag may be left out
UNSEEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)|<(?:meta|link|base)\b(?:[^>"']|"[^"]*"|'[^']*')*+>""", re.S | re.I)
BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|td|th|dt|dd|table|figcaption|section|article|nav|footer|header|aside|main|blockquote|pre|form)\b[^>]*>", re.I)
MARKUP = re.compile(r"<[/!?a-zA-Z][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.S | re.I)
LANGUAGE = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([\w-]+)""", re.I)
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

RECORD = "record_id string, type string, refers_to string, target_uri string, date string, block_digest string, headers string, block binary"


def digest(block: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(block).digest()).decode()


def record_id(*parts: str) -> str:
    """The same URN for the same parts, so a task that runs again writes the same record."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(0).join(parts))}>"


def one_line(value: str) -> str:
    return " ".join(value.split())


def record(kind: str, uri: str, date: str, block: bytes, own_id: str, more: dict[str, str]) -> tuple:
    """A row of RECORD; ``headers`` is the header part as it stands in a WARC file, without the empty line."""
    fields = {"WARC-Type": kind, "WARC-Record-ID": own_id, "WARC-Date": date, "WARC-Target-URI": one_line(uri), **more,
              "WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    headers = "\r\n".join([VERSION, *(f"{k}: {v}" for k, v in fields.items() if v)]) + "\r\n"
    return own_id, kind, more.get("WARC-Refers-To"), uri, date, fields["WARC-Block-Digest"], headers, block


def response(page_id: int | None, uri: str, html: str) -> tuple:
    """A page as the response record that a crawler would have stored."""
    body = html.encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body
    return record("response", uri, DATE, http, record_id("response", str(page_id), uri, digest(body)),
                  {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": digest(body)})


def html_of(block: bytes) -> str:
    """The body of an HTTP response as text, in the character set that its header names."""
    head, _, body = block.partition(b"\r\n\r\n")
    named = re.search(rb"(?i)^content-type:[^\r\n]*charset=[\"']?([\w.:-]+)", head, re.M)
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def plain_text(html: str) -> str:
    """All visible text, one line for each block."""
    text = unescape(MARKUP.sub("", BREAKS.sub("\n", " ".join(UNSEEN.sub(" ", html).split()))))
    return "\n".join(line for x in text.split("\n") if (line := one_line(x)))


def header_lines(head: str) -> list[str]:
    """Lines of a header part, each with its continuation lines."""
    return [line for x in re.sub(r"\r?\n[ \t]+", " ", head).split("\n") if (line := x.strip())]


def derived(own_id: str, uri: str, date: str, headers: str, block: bytes) -> list[tuple]:
    """The metadata and the conversion record of a response with these WARC headers."""
    own = header_lines(headers)[1:]
    http = header_lines(block.partition(b"\r\n\r\n")[0].decode("latin-1")) if block.startswith(b"HTTP/") else []
    payload_digest = next((x.partition(":")[2].strip() for x in own if x.lower().startswith("warc-payload-digest:")), "")
    html = html_of(block)
    links = ["".join(x) for x in LINK.findall(html)]
    facts = [("title", (TITLE.search(html) or [""] * 2)[1]), ("language", (LANGUAGE.search(html) or [""] * 2)[1]),
             ("source-digest", payload_digest), *(("outlink", x) for x in links)]
    stored = [*(("http-status", x) for x in http[:1]), *(("http-header", x) for x in http[1:]), *(("warc-header", x) for x in own)]
    fields = "".join(f"{k}: {v}\r\n" for k, v in [*((k, one_line(unescape(x))) for k, x in facts), *stored] if v)
    source = {"WARC-Refers-To": own_id, "WARC-Refers-To-Target-URI": one_line(uri), "WARC-Refers-To-Date": date,
              "WARC-Refers-To-Payload-Digest": payload_digest}
    return [record("metadata", uri, date, fields.encode(), record_id("metadata", own_id), source | {"Content-Type": "application/warc-fields"}),
            record("conversion", uri, date, plain_text(html).encode(), record_id("conversion", own_id),
                   source | {"Content-Type": "text/plain; charset=utf-8"})]


def _records(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in RECORD.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "block" else pa.string()) for n, c in zip(names, columns)], names)


def page_responses(pages: DataFrame) -> DataFrame:
    """Response records (RECORD) of ``page_id``, ``url`` and ``html``. Nulls count as empty; repeated rows share an id."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield _records([response(i, url or "", html or "") for i, url, html in zip(*(c.to_pylist() for c in rows.columns))])

    return pages.select("page_id", "url", "html").mapInArrow(build, RECORD)


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses among rows of RECORD; other types are passed over."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield _records([x for own_id, uri, date, headers, block in zip(*(c.to_pylist() for c in rows.columns))
                            for x in derived(own_id or "", uri or "", date or DATE, headers or "", block or b"")])

    chosen = responses.where("type = 'response'").select("record_id", "target_uri", "date", "headers", "block")
    return chosen.mapInArrow(build, RECORD)


def file_bytes(headers: str, block: bytes) -> bytes:
    """A record as it stands in a WARC file."""
    return headers.encode() + b"\r\n" + block + b"\r\n\r\n"
