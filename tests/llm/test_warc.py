"""Tests for WARC round trips, revisit records, file rollover, determinism and corruption detection."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter

import pytest

from tests.llm.corpus import generate_text, collect_row_counts, with_conflicting_columns
from tierlake.llm.queries import archived_pages
from tierlake.llm.warc import read_warc, write_warc
from tierlake.llm.warc_records import parse_records
from tierlake.sources.small_lists import create_local_df

PAGES_SCHEMA = "page_id long, url string, html string"


def read_archive_bytes(archive_dir) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_edge_case_pages_round_trip_with_digests_and_revisits(spark, tmp_path):
    # One payload and one URL are crafted to mimic WARC record syntax.
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = generate_text(1, 200_000)
    rows = [
        (5, "http://a/\r\nWARC-Type: x", warc_like_html),
        (-2, None, warc_like_html),
        (None, "", warc_like_html),
    ]
    rows += [
        (7, "u", None),
        (8, "u", ""),
        (3, "u", long_html),
        (3, "u", long_html),
        (3, "v", "another"),
    ]
    with_conflicting_columns(create_local_df(spark, rows, PAGES_SCHEMA)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            refers_to,
        )
        for (page_id, _, html), refers_to in zip(
            rows, [-2, None, -2, None, 7, None, 3, None]
        )
        for payload in [(html or "").encode()]
    ]
    report_df = archived_pages(spark, str(tmp_path))
    assert collect_row_counts(
        report_df, "page_id", "payload_bytes", "payload_digest", "refers_to"
    ) == Counter(expected)
    assert report_df.filter(
        "record_type != if(refers_to IS NULL, 'response', 'revisit')"
    ).isEmpty()


def test_write_warc_sorts_rolls_over_and_builds_manifest_regardless_of_partitioning(
    spark, tmp_path
):
    rows = [
        (
            page_id,
            f"http://site/{page_id}",
            generate_text(page_id % 50, 8 * (page_id % 50)),
        )
        for page_id in range(80)
    ]
    pages_df = create_local_df(spark, rows, PAGES_SCHEMA)
    first_dir = tmp_path / "first run"
    second_dir = tmp_path / "second"
    options = {"file_bytes": 4000, "min_shards": 3, "min_revisit_bytes": 300}
    manifest = write_warc(pages_df, str(first_dir), **options).collect()
    second_dir.mkdir()
    (second_dir / manifest[0].file).write_bytes(b"left by a run that stopped")
    write_warc(pages_df.repartition(5), str(second_dir), **options)

    files = read_archive_bytes(first_dir)
    assert (
        files == read_archive_bytes(second_dir)
        and len(files) > 9
        and max(map(len, files.values())) <= 4000
    )
    assert {row.file: row.sha256 for row in manifest} == {
        name: hashlib.sha256(data).hexdigest() for name, data in files.items()
    }
    headers = [
        fields
        for name in files
        for fields, _ in parse_records(gzip.open(first_dir / name))
    ]
    assert [
        int(fields["WARC-Page-ID"]) for fields in headers if "WARC-Page-ID" in fields
    ] == list(range(80))
    digests = {
        fields["WARC-Record-ID"]: fields.get("WARC-Payload-Digest")
        for fields in headers
    }
    revisits = [fields for fields in headers if fields["WARC-Type"] == "revisit"]
    assert revisits and all(
        digests[fields["WARC-Refers-To"]] == fields["WARC-Payload-Digest"]
        for fields in revisits
    )

    expected = [
        (
            page_id,
            url,
            html.encode() if page_id < 50 or len(html.encode()) < 300 else None,
        )
        for page_id, url, html in rows
    ]
    assert collect_row_counts(
        read_warc(spark, str(first_dir)), "page_id", "url", "payload"
    ) == Counter(expected)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(first_dir))


def test_read_warc_raises_on_corrupt_record(spark, tmp_path):
    (entry,) = write_warc(
        create_local_df(spark, [(1, "u", "intact")], PAGES_SCHEMA), str(tmp_path)
    ).collect()
    path = tmp_path / entry.file
    # Simulate corruption by modifying the stored payload.
    path.write_bytes(
        gzip.compress(gzip.decompress(path.read_bytes()).replace(b"intact", b"broken"))
    )
    with pytest.raises(Exception, match="is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_warc(create_local_df(spark, [], PAGES_SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
