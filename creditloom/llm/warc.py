"""Write pages to sharded WARC archives that are byte-identical across runs, and read them back.

Records are range-partitioned and sorted by URL and id. Range bounds come from row hashes rather than Spark's
sampler, so they do not depend on the input partitioning or the cluster. Each task writes to a temporary file and
renames it on completion; a retried task produces the same file. Writing the manifest commits the archive, and
readers open only the files it lists.
"""

import hashlib
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    expr,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.functions.draws import bits_to_uniform
from creditloom.functions.sql import named_columns, with_sql_columns
from creditloom.llm import warc_records
from creditloom.llm.frames import utf8_bytes, column, content_digest, salted_group_join
from creditloom.llm.warc_records import (
    CorruptArchiveError,
    encode_header_value,
    record_id,
    format_sha1_digest,
)
from creditloom.session import get_task_slots
from creditloom.sources.storage import exists, qualify_path, rename, scratch_tables

MANIFEST_SCHEMA = "file string, n_records long, n_bytes long, sha256 string, first_url string, last_url string"
RECORD_SCHEMA = """page_id string, url string, record_type string, record_id string, refers_to string,
    payload_bytes long, payload_digest string, file string, payload binary"""
URL_BYTES_IN_SORT_KEY = 256
SAMPLES_PER_RANGE = 16
# These limits cap the collected sort keys at about 70 MB. Beyond 16 TB, ranges grow and hold more files.
MAX_RANGES = 16_384
ROWS_PER_BATCH = 64
BYTES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, deduplication and date settings. Together with the pages, they fully determine the output bytes."""

    max_file_bytes: int = 128 << 20
    range_bytes: int = 1 << 30
    min_ranges: int = 48
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to ``folder``, which must be accessible to all executors, and return the manifest.

    Payloads of at least ``layout.min_revisit_bytes`` bytes are deduplicated: the row with the largest id (then URL)
    becomes a response record and the others become revisits. Exact duplicates of that row are also responses, each
    with its own record id. Null html becomes an empty payload, a null URL becomes about:blank, and a null id is
    omitted from the headers. Files roll over before their compressed size would exceed ``layout.max_file_bytes``,
    so only a single-record file can be larger. Empty input produces an empty manifest. Raises ``FileExistsError``
    if the folder already has a manifest; after a failed run, repeating the call completes the archive.
    """
    spark = pages.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds an archive")
    keyed_df = _with_sort_keys(pages, id_column, url_column, html_column)
    folder_uri = qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), ROWS_PER_BATCH)
        )
        sorted_rows = (row for chunk in chunks for row in chunk.to_pylist())
        for range_id, range_rows in groupby(sorted_rows, itemgetter("range")):
            entries = _write_range(
                _encode_pages(range_rows, layout.date), range_id, folder_uri, layout
            )
            yield pa.RecordBatch.from_pylist(entries, schema)

    with scratch_tables(spark) as materialize:
        metadata_df = materialize(
            keyed_df.selectExpr(
                "page", "digest", "sort_key", "length(payload) AS n_bytes"
            )
        )
        by_digest = metadata_df.where(
            col("n_bytes") >= layout.min_revisit_bytes
        ).groupBy("digest")
        duplicates_df = materialize(
            by_digest.agg(
                *named_columns(original="max(page)", n_rows="count(*)")
            ).where("n_rows > 1")
        )
        joined_df = salted_group_join(
            keyed_df, duplicates_df, "digest", xxhash64("page"), "left"
        )

        bounds = _compute_range_bounds(metadata_df, layout)
        broadcast_bounds = spark.sparkContext.broadcast(bounds)

        @arrow_udf("int")
        def get_range_id(keys: pa.Array) -> pa.Array:
            return pa.array(
                [bisect_right(broadcast_bounds.value, key) for key in keys.to_pylist()],
                pa.int32(),
            )

        partitioned_df = joined_df.withColumn(
            "range", get_range_id("sort_key")
        ).repartitionById(len(bounds) + 1, "range")
        staging_path = f"{folder}/manifest-{uuid.uuid4().hex}.tmp"
        partitioned_df.sortWithinPartitions("range", "sort_key").mapInArrow(
            write_partition, MANIFEST_SCHEMA
        ).write.json(staging_path)
    rename(spark, staging_path, f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a committed archive, with one row per file."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest")


def read_archive(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """One row per response or revisit in the files that the manifest lists; an altered file raises an error.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are those of the full payload, which only a response
    holds. ``refers_to`` is the ``page_id`` of the response that a revisit repeats.
    """
    folder_uri = qualify_path(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for row in _read_file(folder_uri, entry):
                rows.append(row if with_payloads else row | {"payload": None})
                buffered_bytes += row["payload_bytes"] + 1024
                if buffered_bytes >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = read_manifest(spark, folder)
    n_bytes = manifest.agg(F.sum("n_bytes")).first()[0] or 0
    return manifest.repartition(
        max(get_task_slots(spark), n_bytes // ArchiveLayout.max_file_bytes)
    ).mapInArrow(read_partition, RECORD_SCHEMA)


def _with_sort_keys(
    pages: DataFrame, id_column: str, url_column: str, html_column: str
) -> DataFrame:
    """Return each ``page`` with its payload, payload digest, and a short sort key shared only by duplicate rows."""
    page = struct(
        column(id_column).alias("id"), column(url_column).cast("string").alias("url")
    )
    df = pages.select(page.alias("page"), utf8_bytes(html_column).alias("payload"))
    df = df.withColumn("digest", content_digest(col("payload")))
    url_prefix = (
        f"substring(binary(coalesce(page.url, '')), 1, {URL_BYTES_IN_SORT_KEY})"
    )
    row_hash = content_digest(to_json(struct("page", "digest")))
    keyed_df = with_sql_columns(
        df,
        {
            "sort_key": f"concat({url_prefix}, X'00', binary(lpad(coalesce(string(page.id), ''), 20)))"
        },
    )
    return keyed_df.withColumn("sort_key", concat("sort_key", row_hash))


def _compute_range_bounds(metadata_df: DataFrame, layout: ArchiveLayout) -> list[bytes]:
    """Return sort keys that split the rows into ranges of similar size, using a deterministic hash-based sample."""
    weight = "(n_bytes + 512L)"
    total_bytes = metadata_df.agg(F.sum(expr(weight))).first()[0] or 1
    n_ranges = min(
        max(layout.min_ranges, math.ceil(total_bytes / layout.range_bytes)), MAX_RANGES
    )
    bytes_per_sample = total_bytes / (n_ranges * SAMPLES_PER_RANGE)
    sample_df = metadata_df.where(
        f"{bits_to_uniform('xxhash64(sort_key)')} * {bytes_per_sample!r}D < {weight}"
    ).select("sort_key")
    keys = sorted(sample_df.distinct().toArrow()["sort_key"].to_pylist())
    return sorted(
        {
            keys[len(keys) * range_id // n_ranges]
            for range_id in range(1, n_ranges)
            if keys
        }
    )


def _encode_pages(rows: Iterable[dict], date: str) -> Iterator[tuple[str, bytes]]:
    """Yield the target URL and compressed WARC record for each row."""
    for _, duplicates in groupby(rows, itemgetter("sort_key")):
        for duplicate_idx, row in enumerate(duplicates):
            page = row["page"]
            original = row["original"] or row["page"]
            payload = row["payload"]
            page_id, url = _page_headers(page)
            headers = {
                "WARC-Type": "response" if page == original else "revisit",
                "WARC-Record-ID": record_id(page, row["digest"], duplicate_idx),
                "WARC-Date": date,
                "WARC-Target-URI": url,
                "WARC-Page-ID": page_id,
                "WARC-Payload-Digest": format_sha1_digest(payload),
                "Content-Type": "application/http; msgtype=response",
            }
            if page != original:
                original_id, original_url = _page_headers(original)
                headers |= {
                    "WARC-Profile": warc_records.REVISIT_PROFILE,
                    "WARC-Refers-To": record_id(original, row["digest"], 0),
                    "WARC-Refers-To-Target-URI": original_url,
                    "WARC-Refers-To-Date": date,
                    "WARC-Refers-To-Page-ID": original_id,
                }
            block = warc_records.build_http_header(len(payload)) + (
                payload if page == original else b""
            )
            yield url, warc_records.encode_record(headers, block)


def _page_headers(page: dict) -> tuple[str | None, str]:
    return (
        None if page["id"] is None else encode_header_value(page["id"])
    ), encode_header_value(page["url"] or "about:blank")


def _write_range(
    records: Iterator[tuple[str, bytes]],
    range_id: int,
    folder_uri: str,
    layout: ArchiveLayout,
) -> list[dict]:
    """Write a range's records, rolling over to a new file at the size limit, and return the manifest entries."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    file_system.create_dir(folder)
    entries, next_record = [], next(records, None)
    while next_record:
        filename = f"part-{range_id:05d}-{len(entries):05d}.warc.gz"
        warcinfo = _encode_warcinfo_record(filename, layout.date)
        entry = {
            "file": filename,
            "n_records": 0,
            "n_bytes": len(warcinfo),
            "first_url": next_record[0],
        }
        checksum = hashlib.sha256(warcinfo)
        temp_path = f"{folder}/.{filename}.{uuid.uuid4().hex}.tmp"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while next_record and (
                not entry["n_records"]
                or entry["n_bytes"] + len(next_record[1]) <= layout.max_file_bytes
            ):
                url, record = next_record
                stream.write(record)
                checksum.update(record)
                entry.update(
                    n_records=entry["n_records"] + 1,
                    n_bytes=entry["n_bytes"] + len(record),
                    last_url=url,
                )
                next_record = next(records, None)
        file_system.move(temp_path, f"{folder}/{filename}")
        entries.append(entry | {"sha256": checksum.hexdigest()})
    return entries


def _encode_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return warc_records.encode_record(
        headers, b"software: creditloom\r\nformat: WARC File Format 1.1\r\n"
    )


class _HashingReader:
    """Stream wrapper that computes a running SHA-256 checksum of the bytes read."""

    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        self.checksum = hashlib.sha256()

    def read(self, n_bytes: int) -> bytes:
        data = self.stream.read(n_bytes)
        self.checksum.update(data)
        return data


def _read_file(folder_uri: str, entry: dict) -> Iterator[dict]:
    file_system, folder = FileSystem.from_uri(folder_uri)
    n_records = 0
    with file_system.open_input_stream(
        f"{folder}/{entry['file']}", compression=None
    ) as stream:
        reader = _HashingReader(stream)
        for headers, block in warc_records.decode_records(reader):
            if headers["WARC-Type"] == "warcinfo":
                continue
            http_header, _, payload = block.partition(warc_records.HEADER_TERMINATOR)
            is_response = headers["WARC-Type"] == "response"
            if (
                is_response
                and format_sha1_digest(payload) != headers["WARC-Payload-Digest"]
            ):
                raise CorruptArchiveError(
                    f"The payload of {headers['WARC-Record-ID']} does not match its digest"
                )
            n_records += 1
            yield {
                "page_id": headers.get("WARC-Page-ID"),
                "url": headers["WARC-Target-URI"],
                "record_type": headers["WARC-Type"],
                "record_id": headers["WARC-Record-ID"],
                "refers_to": headers.get("WARC-Refers-To-Page-ID"),
                "payload_bytes": (
                    len(payload)
                    if is_response
                    else int(http_header.rpartition(b"Content-Length:")[2])
                ),
                "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                "file": entry["file"],
                "payload": payload if is_response else None,
            }
    if n_records != entry["n_records"]:
        raise CorruptArchiveError(
            f"{entry['file']} holds {n_records} of its {entry['n_records']} records"
        )
    if reader.checksum.hexdigest() != entry["sha256"]:
        raise CorruptArchiveError(
            f"{entry['file']} is not the file that the manifest lists"
        )
