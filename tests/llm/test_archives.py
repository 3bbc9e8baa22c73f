"""Tests for WACZ web archives. Pages and URLs are synthetic; some files are deliberately corrupt."""

import gzip
import json
import zipfile
from base64 import b32encode
from hashlib import sha1, sha256

import pytest
from pyspark.errors import PythonException

from stopwise.llm import jobs
from stopwise.llm.archives.reading import (
    list_archive_members,
    fetch_records,
    find_archives,
    read_archives,
    locate_records,
)
from stopwise.llm.archives.records import format_record, parse_record
from stopwise.llm.archives.writing import write_archives
from stopwise.llm.archives.zip_directory import (
    list_members,
    iter_member_chunks,
    open_file,
)
from stopwise.sources.literals import create_literal_df

PAGE_SCHEMA = "page_id long, url string, html string"


def resource(record_no):
    return format_record(
        {"WARC-Type": "resource", "X-No": record_no}, b"body\r\n\r\n%d" % record_no
    )


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, tmp_path, as_if_large
):
    htmls = [None, "", "<p>größe 漢</p>", "a\r\n\r\nWARC/1.1\r\n\r\n", "x" * 3_000_000]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: fake",
        "http://example.org/ü",
    ] * 12
    pages = list(zip(range(-2, 100), urls, htmls + ["same"] * 40))
    pages += [pages[2], pages[-1], pages[-2]]
    df = create_literal_df(spark, PAGE_SCHEMA, [*pages, (None, None, "no id")])
    df.selectExpr("*", "1 AS payload", "2 AS digest").write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    actual = jobs.archive_round_trip(spark, str(tmp_path), f"file:{tmp_path}/out put")
    assert sorted(actual.collect()) == sorted(expected)


def test_archives_are_valid_packages_and_roll_over(spark, tmp_path):
    pages = [
        (page_id, f"https://www.example.org/{-page_id}", f"<p>{page_id}")
        for page_id in range(30)
    ]
    df = create_literal_df(spark, PAGE_SCHEMA, pages).coalesce(1)
    paths = [
        row.path
        for row in write_archives(df, str(tmp_path), archive_bytes=4000).collect()
    ]
    assert len(paths) > 1
    payloads = []
    for archive in map(zipfile.ZipFile, paths):
        for item in json.loads(archive.read("datapackage.json"))["resources"]:
            assert (
                item["hash"]
                == f"sha256:{sha256(archive.read(item['path'])).hexdigest()}"
            )
        lines = archive.read("indexes/index.cdxj").splitlines()
        data = archive.read("archive/data.warc.gz")
        assert lines == sorted(lines) and lines[0].startswith(b"org,example)/")
        for entry in (json.loads(line.split(b" ", 2)[2]) for line in lines):
            record = gzip.decompress(data[entry["offset"] :][: entry["length"]])
            payloads.append(parse_record(record).payload.decode())
    assert sorted(payloads) == sorted(html for *_, html in pages)


@pytest.mark.parametrize("zip64", [False, True])
def test_zip_reader_matches_stdlib_zipfile(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {
        "a.warc": b"PK\x05\x06" * 50,
        "ordner/ü.txt": b"text " * 99_999,
        "empty": b"",
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        archive.comment = b"PK\x05\x06 in a comment that is longer than the record"
        for name, content in contents.items():
            archive.writestr(
                name, content, zipfile.ZIP_DEFLATED * name.endswith(".txt")
            )
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == zip64
    with open_file(str(tmp_path / "a.zip")) as source:
        actual = {
            m.name: b"".join(iter_member_chunks(source, m))
            for m in list_members(source)
        }
    assert actual == contents


def test_reads_third_party_archives_with_any_index_format(spark, tmp_path):
    layouts = [
        (".warc", None),
        (".warc.gz", None),
        (".warc", ".cdxj"),
        (".warc.gz", ".cdx.gz"),
    ]
    for archive_no, (suffix, index_suffix) in enumerate(
        [*layouts, (".warc.gz", ".cdx")]
    ):
        records = [resource(20 * archive_no + n) for n in range(20)]
        records = (
            [gzip.compress(r) for r in records] if suffix.endswith(".gz") else records
        )
        lines = [b'!meta 0 {"format": "cdxj"}\n']
        for n, record in enumerate(records):
            location = {
                "offset": str(sum(map(len, records[:n]))),
                "length": len(record),
            }
            lines.append(
                f"key 2026 {json.dumps(location | {'filename': f'w{suffix}'})}\n".encode()
            )
        with zipfile.ZipFile(tmp_path / f"archive {archive_no}.wacz", "w") as archive:
            if index_suffix:
                content = b"".join(
                    map(gzip.compress, lines) if index_suffix.endswith(".gz") else lines
                )
                compression = (
                    zipfile.ZIP_DEFLATED
                    if index_suffix == ".cdx"
                    else zipfile.ZIP_STORED
                )
                archive.writestr(f"indexes/i{index_suffix}", content, compression)
            archive.writestr(f"archive/w{suffix}", b"".join(records))
    members_df = list_archive_members(find_archives(spark, f"{tmp_path}/*.wacz"))
    actual = fetch_records(
        locate_records(members_df, split_bytes=13), split_bytes=500
    ).collect()
    assert sorted((int(row.headers["x-no"]), row.payload) for row in actual) == [
        (record_no, b"body\r\n\r\n%d" % record_no) for record_no in range(100)
    ]


def test_corrupt_input_raises_descriptive_error(spark, tmp_path):
    (tmp_path / "broken.wacz").write_bytes(b"PK\x03\x04 and nothing more")
    with pytest.raises(PythonException, match="broken.wacz: No ZIP directory"):
        read_archives(find_archives(spark, str(tmp_path)))
    with pytest.raises(ValueError, match="stated length"):
        parse_record(resource(1)[:-6])


def test_empty_input_returns_no_records(spark, tmp_path):
    create_literal_df(spark, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archive_round_trip(spark, str(tmp_path)).collect() == []
