"""Test the archive and CSV queries against sequential, single-machine reference implementations."""

import hashlib
from datetime import datetime

import pytest

from canteiro.plans import dumps, ingest
from canteiro.sql_text import expand_sql
from canteiro.streaming.tables import stream_ingest_archives
from tests import awkward_tables, by_hand
from tests.support import assert_rows, read_table_rows, zip_bytes

WORK_HEADERS = ["Obra", "Data de registro", "NI do responsável"]


@pytest.fixture
def archives(data_dir):
    return by_hand.sort_by_landing_time(read_table_rows(data_dir, "landed_archives"))


@pytest.fixture
def files(data_dir):
    landed_files = by_hand.sort_by_landing_time(
        read_table_rows(data_dir, "landed_csvs"), "file_id"
    )
    return {file["file_id"]: file["content"] for file in landed_files}


def read_all_members(archives):
    return [
        (archive["archive_id"], member)
        for archive in archives
        for member in by_hand.read_csv_members(archive["content"]) or []
    ]


def pair_consecutive_tables(archives, predicate):
    """Yield (name, archive ID, table, previous archive ID, previous table) per feed for tables passing ``predicate``."""
    latest = {}
    for archive in archives:
        for name, table in by_hand.read_archive_tables(archive).items():
            if predicate(name, table):
                if (archive["feed_id"], name) in latest:
                    yield name, archive["archive_id"], table, *latest[
                        archive["feed_id"], name
                    ]
                latest[archive["feed_id"], name] = archive["archive_id"], table


ENRICH_THEN_RETRY = expand_sql("""
WITH enriched_companies AS (SELECT * EXCLUDE (partner_rows) FROM {{companies_after_enrichment}}),
enriched_partners AS (FROM partners UNION ALL FROM {{flattened_partners}} SEMI JOIN {{new_company_keys}} USING (cnpj))
SELECT *,
    (SELECT count(*) FROM {{kept_works}} WHERE regexp_replace(owner_id, '[^0-9]', '', 'g') = c.cnpj) AS base_rows
FROM (
    WITH companies AS (FROM enriched_companies), partners AS (FROM enriched_partners)
    FROM {{companies_after_retry}}) c
""")


def test_feed_freshness_reports_lag_for_stale_feed(spark, sample_dir, tmp_path):
    archive = zip_bytes(("obras.csv", "Obra\n1\n"))
    deliveries = [
        (1, datetime(2025, 1, 1), archive),
        (2, datetime(2025, 3, 31), archive),
        (2, datetime(2025, 4, 1), None),
    ]
    rows = [
        dict(zip(("archive_id", "feed_id", "landed_at", "content"), (n, *row)))
        for n, row in enumerate(deliveries)
    ]
    input_dir = awkward_tables.write(tmp_path, sample_dir, {"landed_archives": rows})
    assert_rows(
        ingest.feed_freshness(spark, input_dir).select("feed_id", "days_behind"),
        [(1, 90), (2, 1)],
    )
    assert_rows(
        ingest.feed_freshness(spark, input_dir, datetime(2025, 4, 11)).select(
            "days_behind"
        ),
        [(100,), (11,)],
    )
