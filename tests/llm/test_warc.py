import base64
import hashlib
import uuid

import pytest

from fleetmatch.llm import warc


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, tmp_path, least):
    pages = [(k, f"http://example.com/{k}", f"<p>page {k} é</p>\r\n\r\n" * (k % 7 + 1), k) for k in range(300)]
    pages += [(1000 + k, None, pages[k % 3][2], 0) for k in range(40)]
    pages += [(2000, "http://a b\n", None, 0), (2001, "", "", 0), (None, "x", "lone", 0), (3000, "y", "abc", 0), (3001, "y", "abc", 0)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, payload long").repartition(4)
    files = warc.write_archives(df, f"{tmp_path}/{uuid.uuid4().hex}", least)
    rows = {r.page_id: r for r in warc.read_archives(files).collect()}
    assert len(rows) == len(pages)
    last = {}
    for i, _, html, _ in pages:
        if i is not None:
            last[html or ""] = max(i, last.get(html or "", i))
    for i, _, html, _ in pages:
        data = (html or "").encode()
        r = rows[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        revisit = i is not None and len(data) >= least and last[html or ""] != i
        assert (r.record_type, r.refers_to) == (("revisit", last[html or ""]) if revisit else ("response", None))
        assert r.payload == (None if revisit else data)


def test_few_and_no_pages(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "short")], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(df, str(tmp_path))).first().payload == b"short"
    assert warc.read_archives(warc.write_archives(df.limit(0), str(tmp_path))).collect() == []
