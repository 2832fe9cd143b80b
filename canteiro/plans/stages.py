"""Pipeline orchestration: extract, transform, enrich and retry. Stages share data only through the store."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    get,
    lit,
    map_filter,
    map_from_arrays,
    max_by,
    struct,
    try_element_at,
)

from canteiro.arguments import require_at_least, require_one_of
from canteiro.functions.identifiers import strip_non_digits
from canteiro.functions.names import unique_names, deduplicate_header_names
from canteiro.operators.lookups import FIRST_PASS_MAX_ATTEMPTS, RETRY_PASS_MAX_ATTEMPTS
from canteiro.operators.merge import union_all
from canteiro.operators.register import CUTOFF
from canteiro.operators.skew import join_salted
from canteiro.plans.base import base_rows, stored_base_rows
from canteiro.plans.enrich import (
    FIRST_PASS,
    REPLAY_TIME,
    RETRY_PASS,
    TARGET_SCHEMAS,
    LookupCounts,
    companies_with_partner_counts,
    enrich_new,
    response_log_provider,
    retry_failed,
)
from canteiro.plans.ingest import (
    LANDING_ORDER,
    classify_extract_runs,
    ingest,
    load_landed_archives,
    filter_unloaded_archives,
    check_feed_readability,
    raw_header,
    raw_records,
    retire_superseded,
)
from canteiro.schemas import (
    AREA_HEADER,
    AREAS_TABLE,
    OWNER_HEADER,
    REGISTERED_HEADER,
    WORK_ID_HEADER,
    WORKS_TABLE,
)
from canteiro.sources.archives import ArchiveLimits
from canteiro.sources.csv_files import column_index
from canteiro.sources.fetch import Provider
from canteiro.sources.store import MissingTable, Snapshot, Store
from canteiro.sources.tables import read_table, create_scratch_store

log = logging.getLogger(__name__)

STAGES = ("extract", "transform", "enrich", "retry")


class ExtractFailed(RuntimeError):
    """Raised when the raw load cannot be refreshed and the run cannot fall back to the previous one."""


@dataclass(frozen=True)
class DumpLayout:
    """Names of the required tables and columns in a register's dumps."""

    works_table: str = WORKS_TABLE
    areas_table: str = AREAS_TABLE
    work_id: str = WORK_ID_HEADER
    registered_on: str = REGISTERED_HEADER
    owner_id: str = OWNER_HEADER


@dataclass(frozen=True)
class PipelineSettings:
    """Configuration for a pipeline run.

    ``allow_stale`` enables falling back to the previous raw load when the source is down. A ``strict`` run aborts if
    the latest archive of any feed failed; otherwise failed archives are only reported, and the other feeds continue.
    """

    cutoff: date = CUTOFF
    layout: DumpLayout = DumpLayout()
    limits: ArchiveLimits = ArchiveLimits()
    allow_stale: bool = False
    strict: bool = True
    first_attempts: int = FIRST_PASS_MAX_ATTEMPTS
    retry_attempts: int = RETRY_PASS_MAX_ATTEMPTS
    batch_size: int | None = None
    now: datetime | None = None

    def __post_init__(self) -> None:
        require_at_least(
            1, first_attempts=self.first_attempts, retry_attempts=self.retry_attempts
        )
        if self.batch_size is not None:
            require_at_least(1, batch_size=self.batch_size)


def run_stages(
    store: Store,
    stage: str = "all",
    *,
    archives: DataFrame | None = None,
    provider: Provider | None = None,
    retry_provider: Provider | None = None,
    settings: PipelineSettings = PipelineSettings(),
) -> dict[str, int]:
    """Run one stage, or all four in order, and return the run's counts keyed by metric name.

    ``archives`` is ``None`` when nothing could be fetched. ``retry_provider`` defaults to ``provider``.
    """
    require_one_of(("all", *STAGES), stage=stage)
    selected_stages = STAGES if stage == "all" else (stage,)
    retry_provider = retry_provider or provider
    if ("enrich" in selected_stages and provider is None) or (
        "retry" in selected_stages and retry_provider is None
    ):
        raise ValueError("the enrich and retry stages need a provider")

    counts: dict[str, int] = {}
    if "extract" in selected_stages:
        counts["tables_loaded"] = extract(store, archives, settings)
    if "transform" in selected_stages:
        counts["base_rows"] = transform(store, settings).count()
    if "enrich" in selected_stages:
        base = store.read("base")
        new_counts = enrich_new(
            store,
            base,
            provider,
            settings.first_attempts,
            settings.now,
            settings.batch_size,
        )
        counts |= _prefix_counts("new", new_counts)
    if "retry" in selected_stages:
        retry_counts = retry_failed(
            store,
            retry_provider,
            settings.retry_attempts,
            settings.now,
            settings.batch_size,
        )
        counts |= _prefix_counts("retried", retry_counts)
    log.info("finished %s: %s", stage, counts)
    return counts


def extract(
    store: Store,
    archives: DataFrame | None,
    settings: PipelineSettings = PipelineSettings(),
) -> int:
    """Refresh the raw load and return the number of tables loaded, which is 0 if the previous load was kept."""
    previous_snapshot = store.snapshot()
    if archives is None:
        _require_fallback(previous_snapshot, settings)
        log.warning("the source is unavailable; the raw load was not refreshed")
        return 0
    report = ingest(
        store, filter_unloaded_archives(archives, previous_snapshot), settings.limits
    )
    if report.tables_loaded and "raw_tables" in previous_snapshot:
        retire_superseded(store)
    if settings.strict and report.refused:
        layout = settings.layout
        runs = classify_extract_runs(
            store.snapshot(),
            settings.allow_stale,
            layout.works_table,
            layout.areas_table,
        )
        latest_outcomes = runs.groupBy("feed_id").agg(
            max_by("outcome", struct(*LANDING_ORDER)).alias("outcome")
        )
        feed_counts = dict(latest_outcomes.groupBy("outcome").count().collect())
        if "failed" in feed_counts:
            raise ExtractFailed(
                f"the newest archive of {feed_counts['failed']} feeds was refused; see table archive_runs"
            )
        if "stale" in feed_counts:
            log.warning(
                "%d feeds are unavailable; their raw load was not refreshed",
                feed_counts["stale"],
            )
    return report.tables_loaded


def transform(
    store: Store, settings: PipelineSettings = PipelineSettings()
) -> DataFrame:
    """Rebuild the base table from the raw feed tables if present, otherwise from ``works`` and ``work_areas``."""
    snapshot = store.snapshot()
    if "raw_tables" in snapshot:
        base = build_feed_base_rows(snapshot, settings.cutoff, settings.layout)
    else:
        base = stored_base_rows(snapshot, settings.cutoff)
    return store.publish({"base": base}, snapshot).read("base")


def build_feed_base_rows(
    snapshot: Snapshot, cutoff: date = CUTOFF, layout: DumpLayout = DumpLayout()
) -> DataFrame:
    """Build the base rows for all feeds, skipping any feed that lacks a table or header required by ``layout``.

    The work ID, registration date and owner ID become named columns. All fields are kept in ``work_cells`` and
    ``area_cells``, which :func:`read_feed_base` expands back into columns.
    """
    tables = snapshot.read("raw_tables")

    def find_tables_with_headers(table: str, **headers: str) -> DataFrame:
        index_cols = {
            f"{name}_at": column_index(header) for name, header in headers.items()
        }
        return (
            tables.filter(col("table_name") == table)
            .withColumns(index_cols)
            .dropna(subset=list(index_cols))
        )

    def get_cell(name: str) -> Column:
        return get("cells", col(f"{name}_at")).alias(name)

    work_headers = {
        "work_id": layout.work_id,
        "registered_on": layout.registered_on,
        "owner_id": layout.owner_id,
    }
    area_tables = find_tables_with_headers(layout.areas_table, work_id=layout.work_id)
    work_tables = find_tables_with_headers(layout.works_table, **work_headers).join(
        area_tables.select("feed_id"), "feed_id", "left_semi"
    )
    works = raw_records(snapshot, layout.works_table, work_tables)
    works = works.select(
        "feed_id", *map(get_cell, work_headers), col("cells").alias("work_cells")
    )
    areas = raw_records(snapshot, layout.areas_table, area_tables).select(
        "feed_id",
        get_cell("work_id"),
        col("record_no").alias("load_ord"),
        col("cells").alias("area_cells"),
    )
    return base_rows(works, areas, cutoff, keys=("feed_id", "work_id"))


def read_feed_base(
    snapshot: Snapshot, feed_id: Any, layout: DumpLayout = DumpLayout()
) -> DataFrame:
    """Read one feed's base rows with its source column names: all work columns, then area columns except the ID."""
    _require_current_base(snapshot)
    work_header, area_header = (
        raw_header(snapshot, feed_id, table)
        for table in (layout.works_table, layout.areas_table)
    )
    area_indices = [
        i for i in range(len(area_header)) if i != area_header.index(layout.work_id)
    ]
    cells = [col("work_cells")[i] for i in range(len(work_header))] + [
        col("area_cells")[i] for i in area_indices
    ]
    names = unique_names(work_header + [area_header[i] for i in area_indices])
    return (
        snapshot.read("base")
        .filter(col("feed_id") == feed_id)
        .select(*cells)
        .toDF(*names)
    )


def read_feed_bases(snapshot: Snapshot, layout: DumpLayout = DumpLayout()) -> DataFrame:
    """Read the base rows of all feeds, with ``work_fields`` and ``area_fields`` as maps from header to value.

    ``area_fields`` excludes the work ID, and is null for a work without an area.
    """
    _require_current_base(snapshot)
    base = snapshot.read("base")
    tables = snapshot.read("raw_tables")
    for prefix, table in (("work", layout.works_table), ("area", layout.areas_table)):
        headers = tables.filter(col("table_name") == table).select(
            "feed_id", deduplicate_header_names("header").alias("names")
        )
        fields = map_from_arrays("names", f"{prefix}_cells")
        base_with_headers = join_salted(base, headers, ["feed_id"])
        base = base_with_headers.withColumn(f"{prefix}_fields", fields).drop(
            "names", f"{prefix}_cells"
        )
    return base.withColumn(
        "area_fields", map_filter("area_fields", lambda name, _: name != layout.work_id)
    )


def build_run_metrics(snapshot: Snapshot, counts: Mapping[str, int]) -> DataFrame:
    """Return a run's ``counts`` and the row counts of its output tables as rows of ``metric`` and ``total``."""
    run_counts = snapshot.spark.createDataFrame(
        pa.table({"metric": list(counts), "total": list(counts.values())})
    )
    table_counts = [
        snapshot.read(table).select(
            lit(metric).alias("metric"), count("*").alias("total")
        )
        for metric, table in (
            ("company_rows", "companies"),
            ("partner_rows", "partners"),
        )
    ]
    return union_all([run_counts, *table_counts])


def build_feed_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every feed's base table from landed archives, with all fields of each work and of its last area."""
    store = load_landed_archives(spark, data_dir)
    transform(store)
    base = read_feed_bases(store.snapshot()).withColumn(
        "area", try_element_at("area_fields", lit(AREA_HEADER))
    )
    return base.select(
        "feed_id",
        "work_id",
        "registered_on",
        "owner_id",
        "area",
        "work_fields",
        "area_fields",
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage on the landed archives, and return the companies with their partner and base row counts."""
    store = create_scratch_store(spark, data_dir, *TARGET_SCHEMAS)
    _run_with_recorded_responses(
        store,
        data_dir,
        read_table(spark, data_dir, "landed_archives"),
        PipelineSettings(strict=False, now=REPLAY_TIME),
    )
    snapshot = store.snapshot()
    base_counts = (
        snapshot.read("base")
        .groupBy(strip_non_digits("owner_id").alias("cnpj"))
        .agg(count("*").alias("base_rows"))
    )
    return (
        companies_with_partner_counts(snapshot)
        .join(base_counts, "cnpj", "left")
        .fillna(0, ["base_rows"])
    )


def run_all_on_stale_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage on the previous raw load while the source is down, and return the run's counts."""
    store = create_scratch_store(
        spark, data_dir, "works", "work_areas", *TARGET_SCHEMAS
    )
    counts = _run_with_recorded_responses(
        store, data_dir, None, PipelineSettings(allow_stale=True, now=REPLAY_TIME)
    )
    return build_run_metrics(store.snapshot(), counts)


def _run_with_recorded_responses(
    store: Store, data_dir: str, archives: DataFrame | None, settings: PipelineSettings
) -> dict[str, int]:
    provider, retry_provider = (
        response_log_provider(store.spark, data_dir, pass_no)
        for pass_no in (FIRST_PASS, RETRY_PASS)
    )
    return run_stages(
        store,
        archives=archives,
        provider=provider,
        retry_provider=retry_provider,
        settings=settings,
    )


def _require_fallback(snapshot: Snapshot, settings: PipelineSettings) -> None:
    if not settings.allow_stale:
        raise ExtractFailed("the source is unavailable and stale data is not allowed")
    layout = settings.layout
    try:
        if "raw_tables" not in snapshot:
            for name in ("works", "work_areas"):
                snapshot.read(name).count()
        elif (
            not check_feed_readability(snapshot, layout.works_table, layout.areas_table)
            .agg(bool_and("readable"))
            .first()[0]
        ):
            raise MissingTable(
                "no feed has both raw tables, or those of some feed cannot be read"
            )
    except (MissingTable, PySparkException, Py4JJavaError) as error:
        raise ExtractFailed(
            "the source is unavailable and there is no readable raw load"
        ) from error


def _require_current_base(snapshot: Snapshot) -> None:
    if snapshot.published_in("base") < snapshot.published_in("raw_tables"):
        raise ValueError(
            "the base is older than the raw load, whose headers may differ; run the transform stage"
        )


def _prefix_counts(prefix: str, counts: LookupCounts) -> dict[str, int]:
    return {f"{prefix}_{name}": total for name, total in vars(counts).items()}
