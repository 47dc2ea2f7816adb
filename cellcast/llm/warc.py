"""Metadata and plain-text conversion records derived from captured web pages.

Every response yields a ``metadata`` record (JSON with the source's headers,
title, language and links) and a ``conversion`` record (readable text). Both
name the response they came from by its record identifier and carry its date,
address and payload digest on.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without visible text, and comments, by what opens and what closes them.
_HIDDEN = re.compile(r"<(?:(!--)|(script|style|noscript|template|head)\b)", re.I)
_HIDDEN_END = {"!--": re.compile("-->")} | {
    name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "head")}
_BLOCK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>", re.I)
_TITLE_END = re.compile(r"</title\s*>", re.I)
# Both end at the tag's end at the latest, so that no part of a tag is read again for the next one.
_LANGUAGE = re.compile(r"<html\b[^>]*?(?:\blang=[\"']?([\w-]+)|>)", re.I)
_LINK = re.compile(r"<(a|link|img|script|iframe)\b[^>]*?(?:\b(?:href|src)=(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))|>)", re.I)
_LONG_NUMBER = re.compile(r"&#([0-9]{100,});?")
# The date of captures of unknown time; the format requires one.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*parts: str) -> str:
    """The same parts always give the same identifier."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


def _tagged(html: str) -> int:
    """Where the last tag ends; every tag opened before is closed, so a search up to here never runs on in vain."""
    return html.rfind(">") + 1


def _resolved(text: str) -> str:
    """The text with entities resolved; numbers beyond Unicode give U+FFFD, however long they are."""
    try:
        return unescape(text)
    except ValueError:
        return unescape(_LONG_NUMBER.sub(lambda m: f"&#{m[1].lstrip('0')[:8] or 0};", text))


def _shown(html: str) -> str:
    """The page with a blank for each comment and hidden element; one that is never closed hides nothing."""
    parts, at, start, unclosed = [], 0, 0, set()
    while opened := _HIDDEN.search(html, start):
        kind, start = (opened[1] or opened[2]).lower(), opened.end()
        if kind in unclosed:
            continue
        if closed := _HIDDEN_END[kind].search(html, start):
            parts.append(html[at:opened.start()])
            at = start = closed.end()
        else:
            unclosed.add(kind)
    return " ".join([*parts, html[at:]])


def plain_text(html: str) -> str:
    """The visible text: a line per block, blanks run together, entities resolved."""
    shown = _shown(html).replace("\n", " ")
    end = _tagged(shown)
    text = _TAG.sub("", _BLOCK.sub("\n", shown[:end])) + shown[end:]
    lines = (" ".join((_resolved(line) if "&" in line else line).split()) for line in text.split("\n") if line)
    return "\n".join(line for line in lines if line)


def _title(html: str, end: int) -> str | None:
    opened = _TITLE.search(html, 0, end)
    closed = opened and _TITLE_END.search(html, opened.end())
    return " ".join(_resolved(html[opened.end():closed.start()]).split()) if closed else None


def _metadata(html: str, headers: dict[str, str], http: str) -> str:
    end = _tagged(html)
    lines = [h.partition(":") for h in http.splitlines()]
    links = ((m[1], next((url for url in m.groups()[1:] if url is not None), None)) for m in _LINK.finditer(html, 0, end))
    return json.dumps({
        "source": headers,
        "http": {k.strip(): v.strip() for k, colon, v in lines if colon},
        "title": _title(html, end),
        "language": next((m[1] for m in _LANGUAGE.finditer(html, 0, end) if m[1]), None),
        "links": [{"tag": tag.lower(), "url": _resolved(url)} for tag, url in links if url is not None],
    }, ensure_ascii=False)


_COLUMNS = ["id", "record_type", "record_id", "refers_to", "target_uri", "date", "source_digest", "block_digest", "content_type", "block"]


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            out = []
            for r in batch.slice(at, 500).to_pylist():
                html, url = r["html"] or "", r["url"] or ""
                source = r["record"] or record_id("response", str(r["id"]), url)
                date, payload = r["date"] or UNKNOWN_DATE, digest(html.encode())
                headers = {"WARC-Type": "response", "WARC-Record-ID": source, "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": payload}
                for kind, content, block in (("metadata", "application/json", _metadata(html, headers, r["http"] or "")),
                                             ("conversion", "text/plain", plain_text(html))):
                    out.append((r["id"], kind, record_id(kind, source), source, url, date, payload, digest(block.encode()), content, block))
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], batch.schema.field("id").type), *[pa.array(c, pa.string()) for c in columns[1:]]], _COLUMNS)


def derived_records(responses: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                    record_column: str | None = None, date_column: str | None = None, http_column: str | None = None) -> DataFrame:
    """Two records per response, with id_column, record_type, record_id, refers_to and the source's fields.

    ``refers_to`` is the response's own identifier from ``record_column``, or one
    made from its id and address; ``source_digest`` is the digest of its payload.
    ``http_column`` holds HTTP header lines. Null pages have empty text, null
    addresses an empty address. Repeated rows give repeated records; an empty
    table gives none. Reading time grows with a page's length, also if its tags
    and comments are never closed; such tags are text and name no links.
    """
    maybe = lambda name: (F.col(name) if name else F.lit(None)).cast("string")
    kind = responses.schema[id_column].dataType.simpleString()
    return (responses.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"),
                             maybe(record_column).alias("record"), maybe(date_column).alias("date"), maybe(http_column).alias("http"))
            .mapInArrow(_derive, f"id {kind}, " + ", ".join(f"{c} string" for c in _COLUMNS[1:]))
            .withColumnRenamed("id", id_column))


def write_records(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped WARC 1.0 files, one per partition."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Refers-To", F.col("refers_to")), line("WARC-Target-URI", F.col("target_uri")), line("WARC-Date", F.col("date")),
        line("WARC-Block-Digest", F.col("block_digest")), line("Content-Type", F.col("content_type")),
        line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), F.col("block"))
    # A record ends with two line breaks, which is what separates the rows.
    records.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
