"""WARC records: pages as responses, and the metadata and plain text derived from them."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.sources.tables import read_table

FETCHED = "1970-01-01T00:00:00Z"   # for pages whose time of fetching is unknown
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # names that are URLs (RFC 4122)
RESPONSES = "page_id long, record binary"
DERIVED = ("page_id long, warc_type string, record_id string, refers_to string, target_uri string, "
           "source_digest string, block_digest string, content_length long, record binary")

HIDDEN = {x: re.compile(rf"(?i)</{x}\s*>") for x in ("script", "style", "noscript", "template")}
HEAD_END, TITLE_END = re.compile(r"(?i)</head\s*>"), re.compile(r"(?i)</title")
BREAKS = frozenset("p div br h1 h2 h3 h4 h5 h6 li ul ol tr table article section nav header footer pre blockquote".split())
TAG = re.compile(r"<(/?)([A-Za-z][A-Za-z0-9]*)?")
LINK = re.compile(r"""(?i)<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
CHARSET = re.compile(r"""(?i)charset\s*=\s*["']?([A-Za-z0-9_.:-]+)""")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC 1.1 record; its length and block digest are added."""
    lines = {**headers, "WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a record; header names in lower case."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers, rest[:int(headers["content-length"])]


def _one_line(text: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]+", "%20", (text or "").strip())


def response(page_id: int | None, url: str | None, page: str | None, fetched: str) -> bytes:
    """A page as the record of the HTTP response that brought it."""
    payload = (page or "").encode()
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             + f"Content-Length: {len(payload)}\r\n\r\n".encode() + payload)
    return record({"WARC-Type": "response", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{page_id} {url} {digest(payload)}')}>",
                   "WARC-Date": fetched, "WARC-Target-URI": _one_line(url), "WARC-Payload-Digest": digest(payload),
                   "Content-Type": "application/http;msgtype=response"}, block)


def read_page(page: str) -> tuple[str, str | None, list[str]]:
    """The text a reader sees, the title and the links of a page, in one pass from left to right.

    The text has a line for each block, without markup, comments, scripts and the head.  Tags,
    comments and scripts that never end reach to the end of the page.
    """
    text, links, title = [], [], None
    at, shown_from, seek_title = 0, 0, True   # text before shown_from belongs to the head
    while (start := page.find("<", at)) >= 0:
        tag = TAG.match(page, start)
        following = page[start + 1:start + 2]
        if start > shown_from:
            text.append(page[max(at, shown_from):start])
        if not tag[2] and following not in ("/", "!", "?"):
            text.append("<" if start >= shown_from else "")
            at = start + 1
            continue
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = len(page) if end < 0 else end + 3
            text.append(" ")
            continue
        name, opens = (tag[2] or "").lower(), not tag[1]
        if name == "a" and opens and (link := LINK.match(page, start)):
            links.append(html.unescape(link[1] or link[2] or link[3] or ""))
        end = page.find(">", start)
        at = len(page) if end < 0 else end + 1
        if name in BREAKS and start >= shown_from:
            text.append("\n")
        elif name in HIDDEN and opens:
            close = HIDDEN[name].search(page, at)
            at = close.end() if close else len(page)
            text.append(" ")
        elif name == "head" and opens and shown_from == 0:
            close = HEAD_END.search(page, at)
            shown_from = close.end() if close else 1
        elif name == "title" and opens and seek_title:
            close, seek_title = TITLE_END.search(page, at), False
            title = html.unescape(" ".join(page[at:close.start()].split())) if close else None
    text.append(page[max(at, shown_from):])
    joined = html.unescape("".join(text))
    return "\n".join(x for line in joined.split("\n") if (x := " ".join(line.split()))), title, links


def plain_text(page: str) -> str:
    """The text of a page as a reader sees it."""
    return read_page(page)[0]


def decoded(payload: bytes, content_type: str) -> str:
    """A page in the charset that its response declares, or else itself; UTF-8 if neither names a known one."""
    declared = CHARSET.search(content_type) or CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        return payload.decode(declared[1] if declared else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derived(source: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of the metadata and the conversion record of a response."""
    headers, block = parse_record(source)
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("utf-8", "replace").split("\r\n")
    http: dict[str, list[str]] = {}
    for name, value in (x.split(":", 1) for x in lines if ":" in x):
        http.setdefault(name, []).append(value.strip())
    types = [v for name, values in http.items() if name.lower() == "content-type" for v in values]
    text, title, links = read_page(decoded(payload, " ".join(types)))
    found = {"status": status, "http_headers": {k: v if len(v) > 1 else v[0] for k, v in http.items()},
             "payload_digest": headers.get("warc-payload-digest", digest(payload)), "title": title, "links": links}
    linked = {"WARC-Date": headers["warc-date"], "WARC-Target-URI": headers.get("warc-target-uri", ""),
              "WARC-Refers-To": headers["warc-record-id"]}
    for kind, mime, data in (("metadata", "application/json", json.dumps(found, ensure_ascii=False).encode()),
                             ("conversion", "text/plain; charset=utf-8", text.encode())):
        name = uuid.uuid5(NAMESPACE, f"{kind} {headers['warc-record-id']}")
        yield {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{name}>", **linked,
               "WARC-Source-Digest": found["payload_digest"], "Content-Type": mime}, data


def response_records(pages: DataFrame, fetched: str = FETCHED) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) as WARC response records.

    Null texts count as empty.  Every row gives a record.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [response(*x, fetched) for x in zip(*(batch.column(k).to_pylist() for k in range(3)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.binary())], ["page_id", "record"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(run, RESPONSES)


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each response record.

    Both name the response in ``WARC-Refers-To`` and carry its date, target and
    payload digest; the metadata keep its HTTP headers, with a list of values for those
    that come more than once.  Rows without a record are
    left out, repeated rows give repeated records, and an empty page gives an empty
    text.  An empty table gives an empty one.
    """
    names = [x.split()[0] for x in DERIVED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page_id, source in zip(batch.column("page_id").to_pylist(), batch.column("record").to_pylist()):
                for headers, block in derived(source):
                    rows.append((page_id, headers["WARC-Type"], headers["WARC-Record-ID"], headers["WARC-Refers-To"],
                                 headers["WARC-Target-URI"], headers["WARC-Source-Digest"], digest(block), len(block),
                                 record(headers, block)))
            kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array(x, kinds[field.split()[1]]) for x, field in
                                              zip(list(zip(*rows)) or [()] * len(names), DERIVED.split(", "))], names)

    return responses.where("record is not null").select("page_id", "record").mapInArrow(run, DERIVED)


def derived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and conversion records of all pages."""
    return derive_records(response_records(read_table(spark, data_dir, "pages")))
