import json
import time

import pytest

from airstar.llm.warc import derive_records, derived, digest, parse_record, plain_text, read_page, record, response_records

PAGE = """<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><h1>Head</h1>
<script>var t="</p>";</script><p>One <b>two</b>&nbsp;three<br>four</p><a href="/x?a=1&amp;b=2">link</a> 1 < 2</body>"""


def test_plain_text():
    assert plain_text(PAGE) == "Head\nOne two three\nfour\nlink 1 < 2"
    assert plain_text("") == "" and plain_text("<p>open <!-- never closed") == "open"


def test_derived_records_refer_to_their_response(spark):
    rows = [(1, "http://a.example/1", PAGE, 5), (2, "http://a.example/2", None, 5), (None, None, "", None), (1, "http://a.example/1", PAGE, 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, record int")
    sources = [parse_record(r.record) for r in response_records(pages).collect()]
    ids = {headers["warc-record-id"] for headers, _ in sources}
    found = derive_records(response_records(pages)).collect()
    assert len(found) == 2 * len(rows) and {r.refers_to for r in found} == ids
    for r in found:
        headers, block = parse_record(r.record)
        assert headers["warc-block-digest"] == r.block_digest == digest(block) and r.content_length == len(block)
        assert headers["warc-refers-to"] == r.refers_to and headers["warc-target-uri"] == r.target_uri
    metadata = json.loads(parse_record(next(r for r in found if r.page_id == 1 and r.warc_type == "metadata").record)[1])
    assert metadata["title"] == "A & B" and metadata["links"] == ["/x?a=1&b=2"]
    assert metadata["payload_digest"] == digest(PAGE.encode())
    assert metadata["http_headers"]["Content-Type"] == "text/html; charset=utf-8"
    assert derive_records(response_records(pages.limit(0))).count() == 0


@pytest.mark.parametrize("part", ["<a ", "<a href=", "<head>", "<title>", "<p ", "<!-- ", "<script>", "< ", "</", "<a href='x"])
def test_broken_pages_take_linear_time(part):
    start = time.process_time()
    read_page(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 3


def test_pages_with_open_ends():
    assert read_page("a<b>b</b><head>c<title>T</title>d") == ("abcTd", "T", [])
    assert read_page("<head><title>T</title>x<p></head>see <a href=one>1</a><A HREF='t>wo'>2</A> <script>no") == ("see 1wo'>2", "T", ["one", "t>wo"])
    assert read_page("x &lt;b&gt; 3 < 4 <!DOCTYPE q><br/>y<a href=\"z\"") == ("x <b> 3 < 4\ny", None, ["z"])


def test_real_responses_keep_headers_and_charset():
    """A made-up response in Latin-1 that sets two cookies."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n\r\n"
    source = record({"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Date": "2024-01-01T00:00:00Z"}, http + "<p>déjà".encode("latin-1"))
    (_, metadata), (_, text) = derived(source)
    assert json.loads(metadata)["http_headers"]["Set-Cookie"] == ["a=1", "b=2"] and text.decode() == "déjà"


def test_different_pages_without_names_have_different_ids(spark):
    pages = spark.createDataFrame([(None, None, "one"), (None, None, "two")], "page_id long, url string, html string")
    assert len({parse_record(r.record)[0]["warc-record-id"] for r in response_records(pages).collect()}) == 2
