"""Write web pages as WACZ archives, deduplicating payloads."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from hashlib import sha256
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, sha2, struct, unhex

from stopwise.llm.archives.records import format_record, payload_digest
from stopwise.llm.archives.zip_directory import resolve_filesystem
from stopwise.llm.arrays import rebatch_by_bytes
from stopwise.llm.storage import drop_materialized, store
from stopwise.operators.lookup import join_lookup
from stopwise.sources.tables import publish

PAGE_ID_FIELD = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    archive_bytes: int = 256 << 20,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`), and return the archives' `path`s.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among pages with identical
    payloads, the one with the largest id is written as a response (once per row, if duplicated) and
    the others as revisits that reference it. A page without a URL gets a URN. The writer rolls over
    to a new archive at about `archive_bytes`, which also bounds each task's in-memory index.

    Each task attempt writes uniquely named files. Only files from attempts that Spark accepts are
    listed in the `manifest` table under `output_dir`, so a lost executor cannot duplicate a record.
    """
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    rows = pages.dropna(subset="page_id").select(
        col("page_id").cast("long"),
        expr("coalesce(nullif(string(url), ''), 'urn:page:' || page_id) AS url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("digest"),
    )
    originals = rows.groupBy("digest").agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n_pages")
    )
    originals = store(originals.filter("n_pages > 1").drop("n_pages"), "originals")
    rows = join_lookup(rows, originals.rows, ["digest"], "left", "page_id").drop(
        "digest"
    )
    timestamp = (fetched_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    dates = f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", f"{timestamp:%Y%m%d%H%M%S}"
    writer = _ArchiveWriter(output_dir, *dates, archive_bytes, gzip_level)
    manifest = publish(
        rows.mapInArrow(writer.write, "path string"), f"{output_dir}/manifest"
    )
    drop_materialized(originals)
    return manifest


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    record_date: str
    index_date: str
    archive_bytes: int
    gzip_level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for table in rebatch_by_bytes(batches, "payload", 1 << 20)
            for page in table.to_pylist()
        )
        for first_page in pages:
            name = f"pages-{uuid4().hex}.wacz"
            filesystem, output_dir = resolve_filesystem(self.folder)
            filesystem.create_dir(output_dir)
            with filesystem.open_output_stream(
                f"{output_dir}/{name}", buffer_size=1 << 20
            ) as sink:
                self._write_archive(sink, chain([first_page], pages))
            yield pa.record_batch({"path": [f"{self.folder}/{name}"]})

    def _write_archive(self, sink: pa.NativeFile, pages: Iterator[dict]) -> None:
        index_lines = []

        def iter_records() -> Iterator[bytes]:
            offset = 0
            for page in pages:
                headers, record = self._record(page)
                index_lines.append(self._index_line(headers, offset, len(record)))
                yield record
                offset += len(record)
                if offset >= self.archive_bytes:
                    return

        with ZipFile(sink, "w") as archive:
            resources = [_add_member(archive, "archive/data.warc.gz", iter_records())]
            resources.append(
                _add_member(archive, "indexes/index.cdxj", sorted(index_lines))
            )
            package = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            archive.writestr("datapackage.json", json.dumps(package))

    def _record(self, page: dict) -> tuple[dict, bytes]:
        """Return a page's WARC headers and its record as an independently readable gzip member."""
        original = page["original"] or page
        digest = payload_digest(page["payload"])
        block = _HTTP_HEADER % len(page["payload"])
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(page, digest),
            "WARC-Date": self.record_date,
            "WARC-Target-URI": quote(page["url"], _URL_SAFE_CHARS),
            "WARC-Payload-Digest": digest,
            PAGE_ID_FIELD: page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        if original["page_id"] == page["page_id"]:
            block += page["payload"]
        else:
            headers |= {
                "WARC-Type": "revisit",
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(original, digest),
                "WARC-Refers-To-Target-URI": quote(original["url"], _URL_SAFE_CHARS),
                "WARC-Refers-To-Date": self.record_date,
            }
        compressor = zlib.compressobj(self.gzip_level, wbits=31)
        return (
            headers,
            compressor.compress(format_record(headers, block)) + compressor.flush(),
        )

    def _index_line(self, headers: dict, offset: int, length: int) -> bytes:
        entry = {
            "url": headers["WARC-Target-URI"],
            "mime": (
                "warc/revisit" if headers["WARC-Type"] == "revisit" else "text/html"
            ),
            "status": 200,
            "digest": headers["WARC-Payload-Digest"],
            "offset": offset,
            "length": length,
            "filename": "data.warc.gz",
        }
        host, _, path = entry["url"].lower().split("://", 1)[-1].partition("/")
        surt_key = f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
        return f"{surt_key} {self.index_date} {json.dumps(entry)}\n".encode()


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['page_id']} {digest}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _add_member(archive: ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write an uncompressed ZIP member and return its resource entry for `datapackage.json`."""
    checksum, size = sha256(), 0
    with archive.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            checksum.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{checksum.hexdigest()}",
        "bytes": size,
    }
