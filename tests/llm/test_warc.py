import base64
import gzip
import hashlib
from collections import Counter

import pytest

from matchframe.llm import warc, warc_pages
from matchframe.sources.files import FilePath
from tests.builders import make_df, timestamp_at_hour
from tests.llm.corpus import LONG_TEXT, with_conflicting_columns


def record(record_id, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:test:{record_id}>\r\nContent-Length: {len(block)}"
    return (
        header.encode()
        + b"\r\nNote: folded\r\n over lines\r\n\r\n"
        + block
        + b"\r\n\r\n"
    )


BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\n",
    bytes(range(256)) * 9000,
]
RECORDS = [record(record_id, block) for record_id, block in enumerate(BLOCKS)]


def normalise_files(spark, tmp_path, files):
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    paths = [((tmp_path / name).as_uri(),) for name in files]
    output_dir = tmp_path / "with space"
    report_df = warc.normalise(
        make_df(spark, "path string", [*paths, *paths, (None,)]), str(output_dir)
    )
    return output_dir, {
        row.source.rpartition("/")[2]: row for row in report_df.collect()
    }


def test_each_record_is_written_as_indexed_gzip_member(spark, tmp_path):
    output_dir, _ = normalise_files(
        spark, tmp_path, {"whole.warc.gz": gzip.compress(b"".join(RECORDS))}
    )
    index_df = warc.read_index(spark, str(output_dir))
    entries = index_df.orderBy("offset").collect()
    archive = (output_dir / entries[0].file).read_bytes()
    assert [
        gzip.decompress(archive[entry.offset : entry.offset + entry.length])
        for entry in entries
    ] == RECORDS
    assert (
        sum(entry.length for entry in entries) == len(archive)
        and len(list(output_dir.iterdir())) == 2
    )
    (actual,) = warc.read_records(
        index_df.filter("record_id = '<urn:test:1>'"), str(output_dir)
    ).collect()
    assert (actual.block, actual.headers["note"]) == (BLOCKS[1], "folded over lines")


def test_reads_other_archive_layouts_and_reports_corrupt_files(spark, tmp_path):
    content = b"".join(RECORDS)
    files = {
        "plain": content,
        "members": gzip.compress(content[:50]) + gzip.compress(content[50:]),
        "empty": b"",
        # These three are corrupted on purpose.
        "cut": gzip.compress(content)[:-500],
        "short": gzip.compress(content[:-500]),
        "junk": gzip.compress(RECORDS[0] + b"not a record"),
    }
    output_dir, report = normalise_files(spark, tmp_path, files)
    assert [report[name].records for name in files] == [3, 3, 0, 2, 2, 1]
    assert [name for name in files if report[name].error] == ["cut", "short", "junk"]
    block_sizes_df = warc.read_records(
        warc.read_index(spark, str(output_dir)), str(output_dir)
    ).selectExpr("length(block)")
    assert Counter(size for (size,) in block_sizes_df.collect()) == dict(
        zip(map(len, BLOCKS), [5, 4, 2])
    )


def test_fails_fast_when_folder_is_inaccessible_to_tasks(spark, tmp_path, monkeypatch):
    with pytest.raises(warc.InaccessibleFolderError, match="missing"):
        warc.read_records(make_df(spark, warc.INDEX_SCHEMA), str(tmp_path / "missing"))
    # Use a fake URI scheme to simulate a filesystem that only Hadoop supports.
    monkeypatch.setattr(FilePath, "uri", lambda _: "elsewhere://store/archives")
    with pytest.raises(
        warc.InaccessibleFolderError, match="elsewhere://store/archives"
    ):
        warc.write_archives(
            make_df(spark, "record binary", [(RECORDS[0],)]), str(tmp_path)
        )


def round_trip(spark, tmp_path, rows, min_revisit_bytes=0):
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows)
    )
    archives_df = warc.write_archives(
        warc_pages.pages_to_records(pages_df, timestamp_at_hour(0), min_revisit_bytes),
        str(tmp_path / "whole"),
    )
    output_dir = str(tmp_path / "split")
    warc.normalise(archives_df, output_dir)
    return warc_pages.records_to_pages(
        warc.read_records(warc.read_index(spark, output_dir), output_dir)
    ).collect()


def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, as_if_huge
):
    # Each case is (page ID, HTML, ID of the original page for revisit records).
    cases = [
        (5, None, 4),
        (4, "", None),
        (-7, "é\r\n\r\n漢", None),
        (8, "é\r\n\r\n漢", -7),
        (9, LONG_TEXT, None),
    ]
    cases += [
        (4, "", None),
        (None, "", None),
        *[
            (page_id, "hot", 100 if page_id > 100 else None)
            for page_id in range(100, 140)
        ],
    ]

    def make_expected_row(page_id, html, refers_to):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        return (
            page_id,
            page_id and "http://a.test/%0D%0Ax",
            record_type,
            len(payload),
            digest,
            refers_to,
            stored_payload,
        )

    actual = round_trip(
        spark,
        tmp_path,
        [
            (page_id, page_id and "http://a.test/\r\nx", html)
            for page_id, html, _ in cases
        ],
    )
    assert Counter(map(tuple, actual)) == Counter(
        make_expected_row(*case) for case in cases
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    actual = round_trip(
        spark,
        tmp_path,
        [
            (page_id, None, html)
            for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
        ],
        3,
    )
    assert [row.refers_to for row in sorted(actual)] == [None, None, None, 2]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == []
