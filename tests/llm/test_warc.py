"""Tests for WARC archives: exact round trips and checks of the raw files that bypass the library's reader."""

import base64
import gzip
import hashlib
import re
from collections import Counter

import pytest

from creditloom.llm import queries
from creditloom.llm.warc import ArchiveLayout, read_archive, write_archive
from tests.llm import corpus

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = ArchiveLayout(max_file_bytes=4000, min_ranges=3)
PAGE_ROWS = [
    (
        n,
        f"https://example.org/{n * 37 % 101}",
        corpus.generate_text(n, 80) if n % 2 else "<p>same</p>",
    )
    for n in range(150)
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_archives(directory) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


def test_files_are_sorted_rolled_over_listed_in_manifest_and_deterministic(
    spark, tmp_path
):
    manifest = write_archive(
        corpus.create_documents_df(spark, PAGE_ROWS, PAGE_SCHEMA),
        str(tmp_path / "one é"),
        SMALL_LAYOUT,
    ).collect()
    files = read_archives(tmp_path / "one é")
    checksums = {name: hashlib.sha256(data).hexdigest() for name, data in files.items()}
    assert {row.file: row.sha256 for row in manifest} == checksums
    assert sum(row.n_records for row in manifest) == len(PAGE_ROWS) and not list(
        (tmp_path / "one é").glob("*.tmp")
    )
    assert len({name.split("-")[1] for name in files}) == 3
    assert (
        max(map(len, files.values())) <= 4000
        and sorted(map(len, files.values()))[3] > 3000
    )

    text = b"".join(map(gzip.decompress, files.values())).decode()
    written_keys = re.findall(r"\nWARC-Target-URI: (\S+)\r\nWARC-Page-ID: (\d+)", text)
    assert [(url, int(page_id)) for url, page_id in written_keys] == sorted(
        (url, page_id) for page_id, url, _ in PAGE_ROWS
    )
    response_ids = re.findall(r"WARC-Type: response\r\nWARC-Record-ID: (\S+)", text)
    assert (
        len(response_ids) == 76
        and len(set(re.findall(r"WARC-Refers-To: (\S+)", text)) & set(response_ids))
        == 1
    )

    write_archive(
        corpus.create_documents_df(spark, PAGE_ROWS[::-1], PAGE_SCHEMA).repartition(7),
        str(tmp_path / "two"),
        SMALL_LAYOUT,
    )
    assert read_archives(tmp_path / "two") == files


def test_edge_case_rows_round_trip(spark, tmp_path):
    # Synthetic payload and URL that imitate WARC record headers.
    header_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    rows = [(doc_id, None, text) for doc_id, text in corpus.make_edge_case_rows()]
    rows += [
        (1, "http://example.org/é \r\nWARC-Type: x", header_like_payload),
        (10, "", header_like_payload),
    ]
    rows += [(2, "u" * 9000, "ab"), (3, "u", "ab")]
    pages_df = corpus.add_conflicting_columns(
        corpus.create_documents_df(spark, rows, PAGE_SCHEMA)
    )
    write_archive(
        pages_df,
        str(tmp_path),
        ArchiveLayout(max_file_bytes=4000, min_ranges=2, min_revisit_bytes=3),
    )
    records = read_archive(spark, str(tmp_path)).collect()

    expected = [
        (key and str(key), len((html or "").encode()), digest(html))
        for key, _, html in rows
    ]
    assert Counter(
        (row.page_id, row.payload_bytes, row.payload_digest) for row in records
    ) == Counter(expected)
    (revisit,) = (row for row in records if row.record_type == "revisit")
    assert (revisit.page_id, revisit.refers_to, revisit.payload) == ("1", "10", None)
    assert all(
        digest(bytes(row.payload).decode()) == row.payload_digest
        for row in records
        if row.page_id != "1"
    )
    assert len({row.record_id for row in records}) == len(rows)


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        write_archive(
            corpus.create_documents_df(spark, [], PAGE_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )
    assert read_archive(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_archive(
            corpus.create_documents_df(spark, PAGE_ROWS, PAGE_SCHEMA), str(tmp_path)
        )


def test_tolerates_partial_files_from_failed_run_and_detects_corruption(
    spark, tmp_path
):
    # Simulate partially written and corrupted files.
    for name in ("part-00000-00000.warc.gz", "part-00099-00000.warc.gz"):
        (tmp_path / name).write_bytes(b"half a file")
    write_archive(
        corpus.create_documents_df(spark, PAGE_ROWS[:9], PAGE_SCHEMA),
        str(tmp_path),
        ArchiveLayout(min_ranges=1),
    )
    assert read_archive(spark, str(tmp_path)).count() == 9

    file_path = tmp_path / "part-00000-00000.warc.gz"
    file_path.write_bytes(
        gzip.compress(gzip.decompress(file_path.read_bytes()).replace(b"same", b"tame"))
    )
    with pytest.raises(Exception, match="damaged"):
        read_archive(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("with_copies", [False, True])
def test_archived_pages_lists_responses_and_revisits(
    spark, small_dir, tmp_path, with_copies
):
    duplicate_pages = {
        "page_id": [9, 10, -3, 4, 5],
        "url": ["b", "a", None, "c", "c"],
        "html": ["é", "é", "é", "", None],
    }
    data_dir = (
        corpus.write_data_dir(tmp_path, pages=duplicate_pages)
        if with_copies
        else small_dir
    )
    pages = sorted(
        (page_id, html or "")
        for page_id, html in corpus.read_rows(data_dir, "pages", "page_id", "html")
    )
    max_id_by_html = {html: page_id for page_id, html in pages}
    expected = [
        (page_id, len(html.encode()), digest(html))
        + (
            ("response", None)
            if max_id_by_html[html] == page_id
            else ("revisit", max_id_by_html[html])
        )
        for page_id, html in pages
    ]
    assert (
        sorted(map(tuple, queries.archived_pages(spark, data_dir).collect()))
        == expected
    )


def test_rejects_valid_file_from_another_archive(spark, tmp_path):
    for name in ("first", "second"):
        pages_df = corpus.create_documents_df(
            spark, [(1, "http://example.org/", name)], PAGE_SCHEMA
        )
        file_name = (
            write_archive(pages_df, str(tmp_path / name), ArchiveLayout(min_ranges=1))
            .first()
            .file
        )
    (tmp_path / "first" / file_name).write_bytes(
        (tmp_path / "second" / file_name).read_bytes()
    )
    with pytest.raises(Exception, match="not the file that the manifest lists"):
        read_archive(spark, str(tmp_path / "first")).collect()
