"""ARC files of both versions converted to WARC and read back. All pages are made up."""

import gzip
import hashlib

import pytest

from clickwave.llm.archives import parse_arc, read_warc, warc_date, write_warc

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"


def arc(version, records):
    about = f"{version} 0 test\nfields\n".encode()
    out = b"filedesc://test.arc 0.0.0.0 20000101 text/plain %d\n" % len(about) + about + b"\n"
    more = b" 200 - - 0 test.arc" if version == 2 else b""
    for url, date, body in records:
        out += b"%s 192.0.2.1 %s text/html%s %d\n" % (url, date, more, len(body)) + body + b"\n"
    return out


def test_conversion_keeps_payloads_and_refers_to_the_first_capture(spark, tmp_path):
    page = b"<p>WARC/1.1\r\n\r\n\xff" * 20
    first = arc(1, [(b"http://a/x y", b"20010203040506", HTTP + page), (b"http://b/", b"2001", HTTP), (b"http://c/", b"2002", b"")])
    second = gzip.compress(arc(2, [(b"http://d/", b"20000101", HTTP + page), (b"dns:d", b"2003", b"plain")]))
    path = str(tmp_path / "warc")
    write_warc(spark.createDataFrame([("1.arc", first), ("2.arc", second), ("3.arc", b""), ("4.arc", None)], "path string, content binary"), path)
    found = {r.uri: r for r in read_warc(spark, path).collect()}
    assert len(found) == 5
    assert found["http://d/"].record_type == "response" and found["http://a/x y"].record_type == "revisit"
    assert found["http://a/x y"].refers_to_uri == "http://d/"
    assert found["http://a/x y"].payload_bytes == len(page)
    assert {found[u].payload_digest for u in ("http://a/x y", "http://d/")} == {hashlib.sha256(page).hexdigest()}
    assert found["http://b/"].payload_bytes == 0 and found["dns:d"].record_type == "resource"


def test_short_dates_and_broken_archives():
    assert warc_date("2001") == "2001-01-01T00:00:00Z"
    with pytest.raises(ValueError):
        list(parse_arc(arc(1, [(b"http://a/", b"2001", b"body")])[:-3]))
