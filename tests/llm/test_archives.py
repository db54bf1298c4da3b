"""Tests for deduplicated web archives (WARC)."""

import gzip
import hashlib
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from filmloom.llm.archives import (
    archive_pages,
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from filmloom.llm.warc import Capture, build_page_member, read_records
from tests.llm.corpus import generate_text, read_stored_rows, table, write_corpus

# All URLs and pages are synthetic, including those that imitate WARC headers.
LONG = generate_text(1, 300)
JUST_ENOUGH = "é" * 50
TOO_SHORT = "x" * 99
ADVERSARIAL_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" + LONG
PAGES = [
    (7, "https://a.example/seven", LONG),
    (3, "https://a.example/three", LONG),
    (5, None, LONG),
    (None, "https://a.example/no-id", LONG),
    (10, "https://b.example/\r\nWARC-Type: revisit", JUST_ENOUGH),
    (11, "https://b.example/ü x", JUST_ENOUGH),
    (12, "https://c.example/", TOO_SHORT),
    (13, "https://c.example/", TOO_SHORT),
    (14, "https://c.example/null", None),
    (15, "https://c.example/empty", ""),
    (0, "https://d.example/", ADVERSARIAL_PAYLOAD),
    (0, "https://d.example/", ADVERSARIAL_PAYLOAD),
    (16, "https://d.example/again", ADVERSARIAL_PAYLOAD),
]
DATE = "2020-01-01T00:00:00Z"


def expected_report(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    canonical_ids = {}
    for page_id, payload in sorted(row for row in payloads if row[0] is not None):
        canonical_ids.setdefault(payload, page_id)
    report = Counter()
    for page_id, payload in payloads:
        is_revisit = len(payload) >= 100 and canonical_ids[payload] != page_id
        type_and_ref = (
            ("revisit", canonical_ids[payload]) if is_revisit else ("response", None)
        )
        report[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref
        ] += 1
    return report


def read_archived_payloads(spark, archive_dir, **options):
    records = resolve_revisits(
        read_archives(spark, str(archive_dir)), **options
    ).collect()
    return Counter((row.page_id, row.payload.decode()) for row in records)


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_report_matches_python_reference(spark, tmp_path, pages):
    report = archive_pages(spark, write_corpus(tmp_path, pages=pages))
    assert Counter(map(tuple, report.collect())) == expected_report(pages)


def test_report_includes_all_stored_pages(spark, data_dir):
    pages = read_stored_rows(data_dir, "pages", "page_id", "url", "html")
    assert Counter(
        map(tuple, archive_pages(spark, data_dir).collect())
    ) == expected_report(pages)


def test_archives_are_valid_gzip_and_revisits_reference_responses(spark, tmp_path):
    write_archives(table(spark, "pages", PAGES), str(tmp_path / "out"))
    files = list((tmp_path / "out").glob("part-*"))
    contents = [gzip.decompress(file.read_bytes()).decode() for file in files]
    assert all(file.name.endswith(".warc.gz") for file in files)
    assert all(
        text.startswith("WARC/1.1\r\nWARC-Type: warcinfo") for text in contents if text
    )

    warc_text = "".join(contents)
    response_ids = re.findall(
        r"WARC-Type: response\r\nWARC-Record-ID: (\S+)", warc_text
    )
    referenced_ids = re.findall(r"\nWARC-Refers-To: (\S+)", warc_text)
    assert len(referenced_ids) == 5 and set(referenced_ids) <= set(response_ids)
    assert warc_text.count(JUST_ENOUGH) == 1 and warc_text.count(TOO_SHORT) == 2
    with pytest.raises(FileExistsError):
        write_archives(table(spark, "pages", PAGES), str(tmp_path / "out"))


def test_payloads_round_trip_with_skewed_digest_and_large_page(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pages = [
        *PAGES,
        *((i, None, LONG) for i in range(100, 700)),
        (99, None, "huge " * 3_500_000),
    ]
    archive_dir = tmp_path / "out"
    pages_df = table(spark, "pages", pages)
    write_archives(pages_df, str(archive_dir), archive_bytes=20_000, hot_digest_rows=50)
    assert len(list(archive_dir.glob("*.warc.gz"))) > 8
    expected = Counter((page_id, html or "") for page_id, _, html in pages)
    assert read_archived_payloads(spark, archive_dir, hot_digest_rows=50) == expected


def test_deduplicates_payloads_across_crawls(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for page_id in (2, 1):
        member = build_page_member(
            Capture(page_id, None, DATE), "any", len(LONG), LONG.encode(), None
        )
        (tmp_path / "in" / f"{page_id}.warc.gz").write_bytes(member)
    deduplicate_archives(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    records = read_archives(spark, str(tmp_path / "out")).select(
        "page_id", "record_type", "date"
    )
    assert sorted(records.collect()) == [(1, "response", DATE), (2, "revisit", DATE)]


def test_deduplication_raises_on_orphan_revisit(spark, tmp_path):
    orphan = build_page_member(
        Capture(2, None, DATE), "gone", 500, b"", Capture(1, None, DATE)
    )
    (tmp_path / "orphan.warc.gz").write_bytes(orphan)
    with pytest.raises(PySparkException, match="no response for the revisit"):
        deduplicate_archives(spark, str(tmp_path), str(tmp_path / "out"))


def test_corrupt_archive_raises_with_byte_offset():
    member = build_page_member(
        Capture(1, None, DATE), "any", len(LONG), LONG.encode(), None
    )
    # These archives are corrupted on purpose.
    for corrupt in (
        member[:-9],
        member[:40] + b"\xff" * 9 + member[49:],
        gzip.compress(b"text"),
    ):
        with pytest.raises(ValueError, match=f"at byte {len(member)}"):
            list(read_records(memoryview(member + corrupt)))
