import gzip
import hashlib
import io
from pathlib import Path

import pytest

from saleclock.llm import jobs
from saleclock.llm.archive import list_archive, restore_records, write_archive
from saleclock.llm.warc import build_page_records, parse_records, read_warc
from saleclock.operators.reshape import create_literal_df
from tests.compare import assert_same_rows, sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_query,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic page body that mimics the end of one WARC record and the start of the next.
FAKE_WARC_HEADER = (
    "x" * 60 + "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 5\r\n\r\n"
)


def read_warc_files(archive_dir: str) -> dict[Path, bytes]:
    return {
        file: gzip.decompress(file.read_bytes())
        for file in Path(archive_dir).glob("warc/*.gz")
    }


def test_duplicates_become_revisits_of_lowest_id(spark, tmp_path, out_dir):
    bodies = [FAKE_WARC_HEADER] * 3 + ["é" * 50] * 2 + ["y" * 99] * 2 + [None, ""]
    rows = [(10 - n, f"http://example.com/{n}", body) for n, body in enumerate(bodies)]
    create_literal_df(spark, rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    listing = jobs.page_archive(spark, str(tmp_path), out_dir)
    revisits = {10: 8, 9: 8, 7: 6}
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    assert sorted_tuples(
        listing, "page_id", "payload_bytes", "payload_digest", "refers_to"
    ) == [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            revisits.get(page_id),
        )
        for page_id, payload in sorted(payloads.items())
    ]
    assert sorted_tuples(listing.where("record_type = 'revisit'"), "page_id") == [
        (7,),
        (9,),
        (10,),
    ]
    assert (
        b"".join(read_warc_files(out_dir).values()).count(FAKE_WARC_HEADER.encode())
        == 1
    )


def test_edge_case_pages_round_trip_exactly(spark, tmp_path):
    rows = [
        (n, "http://example.com/ü\r\nWARC-Type: x", html)
        for n, html in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, None, FAKE_WARC_HEADER),
        (40, "u", FAKE_WARC_HEADER),
        (40, "u", FAKE_WARC_HEADER),
    ]
    records = build_page_records(
        with_conflicting_columns(create_literal_df(spark, rows, PAGE_SCHEMA))
    )
    archive_dir = str(tmp_path / "web archive 100%")
    write_archive(records, archive_dir)
    assert sorted_tuples(restore_records(spark, archive_dir)) == sorted_tuples(records)
    revisits = list_archive(spark, archive_dir).where("record_type = 'revisit'")
    assert sorted_tuples(revisits, "refers_to") == [("<urn:page:40>",)] * 2


def test_empty_input_produces_empty_archive(spark, out_dir):
    write_archive(
        build_page_records(create_literal_df(spark, [], PAGE_SCHEMA)), out_dir
    )
    assert (
        list_archive(spark, out_dir).count()
        == restore_records(spark, out_dir).count()
        == 0
    )


@pytest.mark.parametrize(
    "complaint", ["does not match its digest", "No payload is stored"]
)
def test_restore_detects_corruption(spark, out_dir, complaint):
    write_archive(
        build_page_records(
            create_literal_df(spark, [(1, "u", "sound " * 30)], PAGE_SCHEMA)
        ),
        out_dir,
    )
    for file, content in read_warc_files(out_dir).items():
        # Deliberately corrupt the file by changing one word or removing all its content.
        corrupted = (
            content.replace(b"sound", b"wound", 1) if "digest" in complaint else b""
        )
        file.write_bytes(gzip.compress(corrupted))
    with pytest.raises(Exception, match=complaint):
        restore_records(spark, out_dir).collect()


def test_parses_third_party_warc_by_content_length(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 6\r\n\r\n"
    record = header + b"a\r\n\r\nb\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record * 2)
    assert (
        sorted_tuples(read_warc(spark, str(tmp_path)))
        == [(header, b"", b"a\r\n\r\nb")] * 2
    )
    for malformed in (record[:-6], b"<html>\r\n\r\n" + record):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(malformed), "broken.warc"))


def test_sample_pages_match_reference_sql(spark, sample_dir):
    expected = run_reference_query("page_archive", sample_dir, "pages")
    assert_same_rows(jobs.page_archive(spark, sample_dir), expected)
