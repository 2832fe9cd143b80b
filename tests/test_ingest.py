"""Test archive ingestion: downloading, unpacking, recurring extracts and the CLI."""

import json
import os
import re
import zipfile
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from canteiro import cli
from canteiro.plans.ingest import (
    classify_extract_runs,
    ingest,
    read_raw_table,
    retire_superseded,
)
from canteiro.plans.stages import (
    ExtractFailed,
    PipelineSettings,
    extract,
    build_feed_base_rows,
    read_feed_bases,
    transform,
)
from canteiro.schemas import TABLES
from canteiro.sources.downloads import DownloadPolicy, download_archives
from canteiro.sources.fetch import LookupResponse
from tests.support import assert_rows, get_executed_plan, zip_bytes

WORKS = "Obra;Data de registro;NI do responsável;Nota\n01;2021-03-04;00.000.001/0001-99;a\n02;2019-01-01;;b\n"
AREAS = "Metragem,Obra,Nota\n90,01,c\n10,01,d\n"
DUMP = zip_bytes(
    ("obras.csv", WORKS.encode("latin-1")),
    ("x/Obras Áreas.csv", AREAS.encode("utf-16")),
)


@pytest.fixture
def delivery(spark):
    """Return a factory that builds a landed-archives DataFrame from feed contents for a given day in January."""

    def build_archives(day: int, contents: dict):
        rows = [
            (100 * day + feed_id, feed_id, datetime(2025, 1, day), None, content)
            for feed_id, content in contents.items()
        ]
        return spark.createDataFrame(rows, TABLES["landed_archives"]).coalesce(1)

    return build_archives


def read_file_texts(directory):
    return [path.read_text() for path in directory.rglob("*") if path.is_file()]


def test_stale_fallback_fails_when_previous_load_is_unreadable(spark, store):
    raw_snapshot = store.publish(
        {"works": spark.range(0), "work_areas": spark.range(3).coalesce(1)}
    )
    assert extract(store, None, PipelineSettings(allow_stale=True)) == 0
    # Simulate corruption of the stored work_areas table.
    Path(
        raw_snapshot.read("work_areas").inputFiles()[0].removeprefix("file://")
    ).write_text("no longer Parquet")
    with pytest.raises(ExtractFailed):
        extract(store, None, PipelineSettings(allow_stale=True))


def test_stale_fallback_applies_only_to_feeds_with_readable_tables(store, delivery):
    ingest(store, delivery(1, {1: DUMP}))
    first_feed_files = store.read("raw_records").inputFiles()
    ingest(store, delivery(1, {2: DUMP}))
    # Simulate corruption of one of the first feed's tables.
    Path(first_feed_files[0].removeprefix("file://")).write_text("no longer Parquet")
    ingest(store, delivery(2, {1: None, 2: None}))
    outcomes_df = classify_extract_runs(store.snapshot(), allow_stale=True).filter(
        "archive_id > 200"
    )
    assert_rows(outcomes_df.select("feed_id", "outcome"), [(1, "failed"), (2, "stale")])
    with pytest.raises(ExtractFailed):
        extract(store, None, PipelineSettings(allow_stale=True))


def test_superseded_dumps_are_excluded_from_reads_then_deleted(store, delivery):
    for day in range(1, 11):
        ingest(store, delivery(day, {1: DUMP, 2: DUMP}))
    assert {
        re.search("/data/(v[0-9]+)", path)[1]
        for path in store.read("raw_records").inputFiles()
    } == {"v10"}

    ingest(store, delivery(11, {2: DUMP}))
    assert read_raw_table(store.snapshot(), 2, "obras").count() == 2
    for _ in range(2):
        retire_superseded(store)
        assert (store.snapshot().version, store.unused_folders()) == (12, [])
        assert_rows(
            store.read("raw_records").select("archive_id"), [(1001,), (1102,)] * 4
        )


def test_archive_content_is_not_shuffled_and_reads_prune_partitions(
    store, delivery, as_if_large, monkeypatch
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(
            store.spark._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "formatted"
            )
        )
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    ingest(store, delivery(1, {1: DUMP, 2: b"<html>"}))
    shuffle_inputs = re.findall(r"Exchange\nInput.*", "".join(plans))
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "content#" in columns
    ]
    scanned_partitions = re.findall(
        r"PartitionFilters: [^\]]*shelf#\d+ = (\w+)",
        get_executed_plan(build_feed_base_rows(store.snapshot())),
    )
    assert sorted(scanned_partitions) == ["obras", "obras_areas"]


def test_feed_bases_preserve_all_fields_under_their_source_headers(store, delivery):
    works_csv = (
        "CEP,NI do responsável,Data de registro,Obra,CEP,\n7,,2022-01-01,05,8,9\n"
    )
    ingest(
        store,
        delivery(
            1,
            {
                1: DUMP,
                2: zip_bytes(
                    ("obras.csv", works_csv), ("obras_areas.csv", "Obra,Uso\n")
                ),
            },
        ),
    )
    transform(store)
    bases = {
        row.feed_id: (row.work_fields, row.area_fields)
        for row in read_feed_bases(store.snapshot()).collect()
    }
    date_header = "Data de registro"
    owner_header = "NI do responsável"
    last_area = {"Metragem": "10", "Nota": "d"}
    assert bases == {
        1: (
            {
                "Obra": "01",
                date_header: "2021-03-04",
                owner_header: "00.000.001/0001-99",
                "Nota": "a",
            },
            last_area,
        ),
        2: (
            {
                "Obra": "05",
                date_header: "2022-01-01",
                owner_header: None,
                "CEP": "7",
                "CEP_1": "8",
                "column5": "9",
            },
            None,
        ),
    }


def test_download_rotates_mirrors_until_success_or_attempt_limit(
    spark, store, tmp_path
):
    (tmp_path / "dump").write_bytes(DUMP)
    (tmp_path / "page").write_bytes(b"<html>")
    dump_url, html_url, missing_url = (
        (tmp_path / name).as_uri() for name in ("dump", "page", "gone")
    )
    mirrors = {
        "third": [missing_url, html_url, dump_url],
        "fourth": [html_url, html_url, missing_url, dump_url],
        "never": [html_url],
        "nowhere": [],
    }
    feeds_df = spark.createDataFrame(
        list(mirrors.items()), "feed_id string, urls array<string>"
    )
    ingest(
        store,
        download_archives(
            feeds_df, tmp_path / "landing", DownloadPolicy(sleep=lambda seconds: None)
        ),
    )
    expected = {
        "third": [],
        "fourth": ["unavailable"],
        "never": ["not_zip"],
        "nowhere": ["unavailable"],
    }
    assert_rows(
        store.read("archive_runs").select("feed_id", "reasons"), expected.items()
    )


def test_cli_runs_all_stages(store, tmp_path, monkeypatch, capsys):
    (tmp_path / "dump.zip").write_bytes(DUMP)
    monkeypatch.setattr(
        cli,
        "HttpLookup",
        lambda template: lambda request: LookupResponse(200, '{"porte": "MICRO"}'),
    )
    cli.main(
        [
            store.root,
            "--download",
            "north",
            (tmp_path / "dump.zip").as_uri(),
            "--lookup-url",
            "unused",
        ]
    )
    counts = json.loads(capsys.readouterr().out)
    assert {name: total for name, total in counts.items() if total} == {
        "tables_loaded": 2,
        "base_rows": 1,
        "new_keys": 1,
        "new_ok": 1,
    }
    assert_rows(
        store.read("companies").select("cnpj", "porte"), [("00000001000199", "MICRO")]
    )


@pytest.mark.parametrize(
    "arguments, exit_code",
    [
        ("--stage extract", 2),
        ("--stage retry", 2),
        ("--stage retry --lookup-url ftp://lookup.invalid/{cnpj}", 2),
        ("--stage transform --keys-per-commit 0", 2),
        ("--stage transform", 1),
        ("--stage extract --archives /no/such/folder --allow-stale", 1),
    ],
)
def test_cli_exits_on_invalid_arguments_or_missing_input(store, arguments, exit_code):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([store.root, *arguments.split()])
    assert exc_info.value.code == exit_code
