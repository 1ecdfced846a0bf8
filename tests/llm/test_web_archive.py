import base64
import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from holdback.llm.capture_index import IndexShard, to_surt_key
from holdback.llm.warc_records import PageRef, format_record, parse_record
from holdback.llm.web_archive import write_archive
from holdback.sources.small import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, to_sorted_tuples


def make_pages_df(spark, rows):
    schema = "page_id bigint, url string, html string, payload string, sha1 int, original int"
    return create_small_df(
        spark, [(*row, "extra", 1, 2) for row in rows], schema
    ).repartition(3)


def expected_records(rows, min_revisit_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = min(
            (
                i
                for i, _, other_html in rows
                if i is not None and (other_html or "") == (html or "")
            ),
            default=None,
        )
        is_revisit = original_id != page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("revisit", original_id, None)
            if is_revisit
            else ("response", None, payload)
        )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/a?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://user@m.example.org:80", "org,example,m)/"),
        ("http://example.org:8080/ä b", "org,example:8080)/%c3%a4%20b"),
        ("not a url", "not%20a%20url"),
        (None, "about:blank"),
    ],
)
def test_surt_key_starts_with_reversed_host(url, key):
    assert to_surt_key(url) == key


def test_revisit_references_response_and_digest_mismatch_is_detected():
    original = PageRef(1, "http://example.org/")
    date = "2024-01-01T00:00:00Z"
    response = gzip.decompress(format_record(original, b"<p>hello</p>", date))
    revisit = gzip.decompress(
        format_record(
            PageRef(2, "http://example.org/b"), b"<p>hello</p>", date, original
        )
    )
    assert response.startswith(b"WARC/1.1\r\n") and response.endswith(
        b"\r\n\r\n<p>hello</p>\r\n\r\n"
    )
    assert (
        b"WARC-Refers-To: " + response.split(b"WARC-Record-ID: ")[1].split()[0]
        in revisit
    )
    assert b"hello" not in revisit
    with pytest.raises(ValueError, match="digest"):
        parse_record(
            gzip.compress(response.replace(b"hello", b"jello"))
        )  # Deliberately corrupt the payload.


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, many_slices, tmp_path, min_revisit_bytes):
    urls = [
        None,
        "",
        "http://a.example/\r\nWARC-Type: x",
        "https://[::1/ü",
        "http://a.example/",
        "\t",
        "x" * 9000,
        "a",
    ]
    rows = [
        (page_id, url, html)
        for page_id, (url, html) in enumerate(zip(urls, EDGE_CASE_TEXTS, strict=True))
    ]
    rows += [
        (9, "u", "same"),
        (8, "v", "same"),
        (8, "v", "same"),
        (None, "w", "same"),
        (None, "w", "alone"),
    ]
    pages_df = make_pages_df(spark, [*rows, (10, "h", "\r\n\r\nWARC/1.1\r\n\r\n")])
    archive = write_archive(
        pages_df,
        str(tmp_path),
        min_revisit_bytes=min_revisit_bytes,
        file_bytes=900,
        block_lines=2,
    )
    records_df = archive.fetch(archive.index.of_urls(pages_df))
    actual_df = records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    expected = expected_records(
        [row[:3] for row in pages_df.collect()], min_revisit_bytes
    )
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(expected)


def test_index_looks_up_hot_url_and_domain_and_skips_unneeded_blocks(
    spark, many_slices, tmp_path
):
    hosts = [
        "example.org",
        "www.example.org:81",
        "m.example.org",
        "example.org.uk",
        "examples.org",
        "example-a.org",
    ]
    urls = ["http://busy.example/"] * 200 + [
        f"https://{host}/{page}" for host in hosts for page in range(60)
    ]
    pages_df = make_pages_df(
        spark, [(page_id, url, f"page {page_id}") for page_id, url in enumerate(urls)]
    )
    index = write_archive(
        pages_df, str(tmp_path), datetime(2024, 5, 6, tzinfo=UTC), block_lines=7
    ).index

    lookup_df = create_small_df(
        spark,
        [("https://BUSY.example#a",), ("http://busy.example",), ("http://zz.zz",)],
        "url string",
    )
    assert sorted(
        (row.page_id, row.timestamp) for row in index.of_urls(lookup_df).collect()
    ) == [(page_id, "20240506000000") for page_id in range(200)]
    assert sorted(
        row.page_id for row in index.of_domain("example.org").collect()
    ) == list(range(200, 380))

    # A shard truncated to its first block can still serve a lookup for a key in that block.
    block_index_path = max(Path(index.folder).glob("*.idx"))
    key, _, _, length = block_index_path.read_text().split()[:4]
    block_reader = pa.BufferReader(
        block_index_path.with_suffix("").read_bytes()[: int(length)]
    )
    assert [
        line.split()[0]
        for line in IndexShard(block_reader, block_index_path.read_bytes()).lines(
            key, key
        )
    ] == [key]


def test_empty_archive_returns_no_records(spark, tmp_path):
    archive = write_archive(make_pages_df(spark, []), str(tmp_path))
    assert archive.fetch(archive.index.of_domain("example.org")).collect() == []
