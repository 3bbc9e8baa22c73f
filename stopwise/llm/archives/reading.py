"""Read WACZ web archives without extracting them.

Reading has three steps, each returning a DataFrame that can be filtered before the next: list each
archive's members from its ZIP central directory, locate the records from the indexes, and fetch the
records with range reads. Uncompressed indexes and records are split by byte range, so even a single
archive is read in parallel. Archives can be on any filesystem PyArrow supports. A corrupt archive
raises an error that includes its path.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    format_string,
    lit,
    raise_error,
    sequence,
    struct,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopwise.llm.archives.records import parse_header, parse_record
from stopwise.llm.archives.zip_directory import (
    STORED,
    Member,
    list_members,
    iter_member_chunks,
    open_file,
)
from stopwise.llm.storage import store
from stopwise.operators.lookup import join_lookup
from stopwise.session import parallelism

# Maximum supported size of a WARC header.
MAX_HEADER_BYTES = 1 << 16
_BATCH_BYTES = 1 << 22
_GZIP_SIGNATURE = b"\x1f\x8b"


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the `path` of each non-empty file in a directory or glob, without opening it."""
    files = spark.read.format("binaryFile").load(pattern)
    return files.where("length > 0").select("path")


def list_archive_members(archives: DataFrame) -> DataFrame:
    """Return `path`, `name`, `method`, `offset` and `size` per member of each distinct archive."""
    n_partitions = parallelism(archives.sparkSession)
    paths = archives.select("path").dropna().distinct().repartition(n_partitions)
    columns = "name string, method int, offset long, size long"
    members = _map_archives(paths, lambda source, _: list_members(source), columns)
    return store(members, "members").rows


def locate_records(members: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Return each record's `path`, `url` and byte range (`start`, `length`) in its archive.

    Locations come from the archive's CDXJ indexes, which may be compressed. If an archive has no
    index, its WARC files are scanned sequentially and `url` is null. WARC files must be STORED
    members, i.e. have no ZIP-level compression.
    """
    n_partitions = parallelism(members.sparkSession)
    indexes = members.where(col("name").rlike(r"\.cdxj?(\.gz)?$"))
    warc_files = members.where(col("name").rlike(r"\.warc(\.gz)?$"))
    if compressed := warc_files.where(col("method") != STORED).head():
        raise ValueError(
            f"{compressed.name} in {compressed.path} is compressed as a whole, not stored"
        )

    is_splittable = (col("method") == STORED) & ~col("name").endswith(".gz")
    step = when(is_splittable, split_bytes).otherwise(1 << 62)
    splits = indexes.withColumn("low", explode(sequence(lit(0), "size", step)))
    splits = splits.withColumn("high", col("low") + step).repartition(n_partitions)
    columns = "file string, url string, within long, length long"
    entries = _map_archives(splits, _read_index_entries, columns)
    offsets = warc_files.select(
        "path", substring_index("name", "/", -1).alias("file"), "offset"
    )
    missing_error = raise_error(
        format_string("%s lacks the indexed file %s", "path", "file")
    )
    indexed = join_lookup(entries, offsets, ["path", "file"], "left", "within").select(
        "path",
        "url",
        (coalesce("offset", missing_error) + col("within")).alias("start"),
        "length",
    )
    unindexed = warc_files.join(indexes.select("path"), "path", "anti").repartition(
        n_partitions
    )
    return indexed.union(
        _map_archives(unindexed, _scan_warc_file, "url string, start long, length long")
    )


def fetch_records(locations: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Fetch `path`, `start`, `headers` (keyed by lowercase name) and `payload` at each location."""
    n_partitions = parallelism(locations.sparkSession)
    split_id = expr(f"start div {split_bytes}")
    partitioned = locations.select("path", "start", "length").repartition(
        n_partitions, "path", split_id
    )
    columns = "start long, headers map<string, string>, payload binary"
    return _map_archives(
        partitioned.sortWithinPartitions("path", "start"), _fetch_record, columns
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """Read all records from the archives listed in the `path` column."""
    return fetch_records(locate_records(list_archive_members(archives)))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Return each record's `record_type`, the given columns and an `original` struct of them.

    For a revisit, `original` comes from the referenced record, or is null if that is missing. For
    any other record it comes from the record itself. The input is read once, and only the required
    columns are materialized.
    """
    fields = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "target": "warc-refers-to",
    }
    header_cols = (col("headers")[field].alias(name) for name, field in fields.items())
    rows = store(
        records.select(*header_cols, struct(*columns).alias("own")), "records"
    ).rows
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = rows.where(~is_revisit).withColumn("original", col("own"))
    targets = non_revisits.selectExpr("record_id AS target", "original").dropDuplicates(
        ["target"]
    )
    revisits = join_lookup(
        rows.where(is_revisit), targets, ["target"], "left", "record_id"
    )
    return non_revisits.unionByName(revisits).select("record_type", "own.*", "original")


def _map_archives(
    rows: DataFrame,
    read: Callable[[pa.NativeFile, dict], Iterable[tuple]],
    columns: str,
) -> DataFrame:
    """Call `read` on each row and its open archive, prepending `path` to every result."""
    schema = StructType.fromDDL(f"path string, {columns}")
    return rows.mapInArrow(partial(_read_rows, read, to_arrow_schema(schema)), schema)


def _read_rows(
    read: Callable, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results, buffered_bytes = [], 0
    all_rows = (row for batch in batches for row in batch.to_pylist())
    for path, rows in groupby(all_rows, itemgetter("path")):
        try:
            with open_file(path) as source:
                for result in (result for row in rows for result in read(source, row)):
                    results.append((path, *result))
                    buffered_bytes += 512 + (
                        len(result[-1]) if isinstance(result[-1], bytes) else 0
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*results)), schema=schema)
                        results, buffered_bytes = [], 0
        except (ValueError, zlib.error) as error:
            raise ValueError(f"Cannot read {path}: {error}") from error
    if results:
        yield pa.record_batch(list(zip(*results)), schema=schema)


def _row_to_member(row: dict) -> Member:
    return Member(*(row[field] for field in Member._fields))


def _read_index_entries(source: pa.NativeFile, part: dict) -> Iterator[tuple]:
    """Yield one split's index entries: lines that start in (`low`, `high`], or at offset 0."""
    chunks = iter_member_chunks(source, _row_to_member(part), part["low"])
    if part["name"].endswith(".gz"):
        chunks = (data for data, _ in _gunzip(chunks))
    position = part["low"]
    for line in _iter_lines(chunks):
        if position > part["high"]:
            return
        in_split = position == 0 or position > part["low"]
        if in_split and line.strip() and not line.startswith(b"!"):
            entry = json.loads(line.split(b" ", 2)[-1])
            filename = entry["filename"].rpartition("/")[2]
            yield filename, entry.get("url"), int(entry["offset"]), int(entry["length"])
        position += len(line) + 1


def _scan_warc_file(source: pa.NativeFile, file: dict) -> Iterator[tuple]:
    """The places of the records in a WARC file, from their gzip members or stated lengths."""
    start = file["offset"]
    if file["name"].endswith(".gz"):
        for _, length in _gunzip(iter_member_chunks(source, _row_to_member(file))):
            if length:
                yield None, start, length
                start += length
    while start < file["offset"] + file["size"]:
        headers, header_size = parse_header(source.read_at(MAX_HEADER_BYTES, start))
        length = header_size + int(headers["content-length"]) + len(b"\r\n\r\n")
        yield None, start, length
        start += length


def _fetch_record(source: pa.NativeFile, place: dict) -> Iterator[tuple]:
    data = source.read_at(place["length"], place["start"])
    if data.startswith(_GZIP_SIGNATURE):
        data = zlib.decompress(data, 31)
    yield place["start"], *parse_record(data)


def _gunzip(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
    """Decompress concatenated gzip members, yielding `(data, size)` for each chunk.

    `size` is the member's compressed size on its last chunk, and 0 otherwise.
    """
    decompressor = zlib.decompressobj(31)
    compressed_size = 0
    for chunk in chunks:
        while chunk:
            data = decompressor.decompress(chunk)
            compressed_size += len(chunk) - len(decompressor.unused_data)
            yield data, compressed_size * decompressor.eof
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(31)
                compressed_size = 0
    if compressed_size:
        raise ValueError("A gzip member is cut short")


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder
