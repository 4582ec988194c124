import gzip
import hashlib
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tallyport.llm.warc import WebArchive, coalesce_ranges
from tests.llm.support import generate_text, with_extra_columns
from tests.support import create_df

SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999

# Synthetic test data, including the injected WARC header lines.
PAGES = [
    (1, "http://a.example/1", LARGE),
    (9, "http://a.example/9", LARGE),
    (9, "http://a.example/9", LARGE),
    (None, "http://a.example/none", LARGE),
    (2, "http://a.example/2", SMALL),
    (3, "http://a.example/3", SMALL),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "http://b.example/ü b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (7, "http://b.example/long", generate_text(1, 1000) * 2000),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive [1]")
    pages_df = with_extra_columns(
        create_df(spark, PAGES, SCHEMA), "payload", "content", "offset"
    ).repartition(2)
    WebArchive(spark, str(archive_dir)).write(pages_df, file_bytes=1000)
    return archive_dir


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, folder):
    records = WebArchive(spark, str(folder)).read().collect()
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        is_revisit = page_id in (1, None)
        type_and_ref = ("revisit", 9) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                url,
                *type_and_ref,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
            )
        )
    assert Counter(tuple(row)[:-1] for row in records) == Counter(expected)
    assert all(
        (row.payload is None) == (row.record_type == "revisit") for row in records
    )


def test_pages_round_trip(any_spark, folder):
    archive = WebArchive(any_spark, str(folder))
    actual = Counter(
        (row.page_id, row.url, row.payload.decode())
        for row in archive.read_pages().collect()
    )
    assert actual == Counter((page_id, url, html or "") for page_id, url, html in PAGES)
    assert [
        row.payload.decode() for row in archive.read_pages("url like '%/1'").collect()
    ] == [LARGE]


def test_files_conform_to_warc_spec_and_are_fully_indexed(spark, folder):
    index = WebArchive(spark, str(folder)).index().collect()
    files = list(folder.glob("records/*"))
    record_ids = set()
    referenced_ids = set()
    assert len(files) > 2
    assert sum(entry.length for entry in index) == sum(
        file.stat().st_size for file in files
    )
    for entry in index:
        record = gzip.decompress(
            (folder / entry.file).read_bytes()[entry.offset :][: entry.length]
        )
        header, _, body = record.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\nWARC-Type: ")
            and header.count(b"\nWARC-Type") == 1
        )
        assert (
            body[int(re.search(rb"\nContent-Length: (\d+)", header)[1]) :]
            == b"\r\n\r\n"
        )
        record_ids.update(re.findall(rb"WARC-Record-ID: (\S+)", header))
        referenced_ids.update(re.findall(rb"WARC-Refers-To: (\S+)", header))
    assert len(referenced_ids) == 1 and referenced_ids < record_ids


def test_coalesces_ranges_within_max_gap():
    entries = [{"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 100)]
    ranges = [
        (start, end, len(members))
        for start, end, members in coalesce_ranges(entries, max_gap=5)
    ]
    assert ranges == [(0, 35, 3), (41, 51, 1), (100, 110, 1)]


def test_corrupt_record_raises_only_when_read(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(
        create_df(
            spark,
            [(key, f"u{key}", generate_text(key, 50)) for key in range(3)],
            SCHEMA,
        ).coalesce(1)
    )
    entry = archive.index().filter("page_id = 1").first()
    # Simulate corruption by zeroing part of one record.
    with (tmp_path / entry.file).open("r+b") as file:
        file.seek(entry.offset + 20)
        file.write(bytes(30))
    assert len(archive.read(archive.index().filter("page_id != 1")).collect()) == 2
    with pytest.raises(PythonException):
        archive.read().collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(create_df(spark, [], SCHEMA))
    assert archive.index().collect() == archive.read().collect() == []
