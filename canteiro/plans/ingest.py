"""Extract landed ZIP dumps and publish them as raw tables with string columns.

Each feed has its own tables, and headers vary between feeds and over time. To load any number of them in a single
Spark plan, all feeds share three stored tables:

``raw_tables``
    One row per feed and table: its source archive, ``header`` and ``record_count``, and the store version in which
    it was loaded (``loaded_in``).
``raw_records``
    One row per record: feed, table, archive, ``loaded_in``, ``record_no`` and the array ``cells``. Files are
    partitioned by table name and sorted by feed. A load is removed from the read path once all its tables have been
    superseded, and :func:`retire_superseded` cleans up partially superseded loads.
``archive_runs``
    One row per processed archive, with either its rejection ``reasons`` or the ``tables`` it contains.

:func:`read_raw_table` returns one feed's table with regular named columns.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    bitwise_not,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    max_by,
    percentile_approx,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from canteiro.functions.dates import epoch_micros
from canteiro.functions.names import unique_names
from canteiro.operators.latest import last_per_key
from canteiro.operators.merge import Delta, union_all, upsert_latest
from canteiro.operators.ordering import with_previous
from canteiro.operators.skew import join_salted
from canteiro.schemas import AREAS_TABLE, WORKS_TABLE
from canteiro.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
    write_and_read,
)
from canteiro.sources.archives import (
    FETCH_FAILURES,
    ArchiveLimits,
    list_entries,
    member_blocks,
    validate_archives,
)
from canteiro.sources.csv_files import (
    CsvLoad,
    build_load_report,
    explode_cells,
    count_null_cells,
    stage_blocks,
)
from canteiro.sources.filesystem import FileSystem, escape_glob
from canteiro.sources.store import (
    MAX_PARTS,
    MissingTable,
    RollingAppend,
    Snapshot,
    Store,
)
from canteiro.sources.tables import read_table, create_scratch_store
from canteiro.sources.task_io import with_small_batches

log = logging.getLogger(__name__)

TABLE_KEY = ["feed_id", "table_name"]
LANDING_ORDER = ["landed_at", "archive_id"]
_MEMBER_KEY = ["archive_id", "member_no"]
_LOADED_KEY = [*TABLE_KEY, "archive_id", "loaded_in"]

# Table names are truncated to this length in partition values, because directory names have a length limit.
_PARTITION_VALUE_MAX_LENGTH = 100


@dataclass(frozen=True, eq=False)
class StagedArchives:
    """Archives that have been extracted and validated, but not yet published.

    ``runs`` has one row per archive with its rejection ``reasons``. ``load.files`` has one row per CSV member of
    the accepted archives, with its feed, landing time and table name.
    """

    runs: DataFrame
    load: CsvLoad


@dataclass(frozen=True)
class IngestReport:
    """Counts of the archives processed, archives rejected and feed tables replaced by a load."""

    archives: int = 0
    refused: int = 0
    tables_loaded: int = 0


def stage_archives(
    archives: DataFrame, limits: ArchiveLimits = ArchiveLimits()
) -> StagedArchives:
    """Validate every archive, extract the valid ones, and reject any with a corrupt or malformed member."""
    validation_results = materialize(
        validate_archives(with_small_batches(list_entries(archives)), limits),
        "archive-verdicts",
    )
    blocks = stage_blocks(member_blocks(archives, limits))

    archive_cols = ["archive_id", "feed_id", "landed_at"]
    member_metadata = validation_results.filter(size("rules") == 0).select(
        *archive_cols, inline("members")
    )
    members = materialize(
        build_load_report(blocks, _MEMBER_KEY).join(member_metadata, _MEMBER_KEY),
        "archive-members",
    )
    errors = (
        members.filter(col("fault").isNotNull())
        .groupBy("archive_id")
        .agg(collect_set("fault").alias("faults"))
    )
    reasons = coalesce(sort_array("faults"), "rules")
    tables = when(size(reasons) == 0, sort_array("members.table_name"))
    runs = validation_results.join(errors, "archive_id", "left").select(
        *archive_cols, reasons.alias("reasons"), tables.alias("tables")
    )
    return StagedArchives(
        runs,
        CsvLoad(_MEMBER_KEY, blocks, members.join(errors, "archive_id", "left_anti")),
    )


def publish_archives(store: Store, staged: StagedArchives) -> IngestReport:
    """Load each feed table from the latest valid archive that contains it, all in a single commit.

    Only those members are parsed into records. Late-arriving older archives and duplicates leave the tables unchanged.
    """
    snapshot = store.snapshot()
    if "raw_tables" in snapshot:
        latest_members = upsert_latest(
            snapshot.read("raw_tables"), staged.load.files, TABLE_KEY, LANDING_ORDER
        ).rows
    else:
        latest_members = last_per_key(staged.load.files, TABLE_KEY, LANDING_ORDER)
    latest_members = latest_members.withColumn("loaded_in", lit(snapshot.version + 1))
    latest_members, counts = materialize_with_metrics(
        latest_members, "newest-members", tables_loaded=count("*")
    )
    observation = Observation()
    runs = staged.runs.observe(
        observation,
        count("*").alias("archives"),
        count_if(_is_refused()).alias("refused"),
    )
    changes = {"archive_runs": Delta(runs, ["archive_id"])}
    if counts["tables_loaded"] or "raw_tables" not in snapshot:
        changes |= _build_replacement_changes(
            snapshot, latest_members, staged.load.records(latest_members)
        )
    store.compact(
        "archive_runs", max_parts=MAX_PARTS, after=store.publish(changes, snapshot)
    )
    report = IngestReport(**observation.get, **counts)
    log.info("loaded %d tables from %d archives", report.tables_loaded, report.archives)
    if report.refused:
        log.warning(
            "refused %d archives; table archive_runs of %s has the reasons",
            report.refused,
            store.root,
        )
    return report


def ingest(
    store: Store, archives: DataFrame, limits: ArchiveLimits = ArchiveLimits()
) -> IngestReport:
    """Load ``archives`` into the store's raw tables. Rejected archives are skipped without blocking the others."""
    with scratch_scope(store.spark):
        return publish_archives(store, stage_archives(archives, limits))


def retire_superseded(store: Store) -> None:
    """Rewrite the current tables of partially superseded loads into a new load, and drop the old loads.

    Their files are deleted only if this ``store`` instance wrote them; files from earlier runs are left to a
    retention job. Nothing is published if there are no superseded records.
    """
    snapshot = store.snapshot()
    tables = snapshot.read("raw_tables")
    superseded = (
        snapshot.read("raw_records")
        .select(*_LOADED_KEY)
        .distinct()
        .join(tables, _LOADED_KEY, "left_anti")
    )
    if load_ids := _distinct_load_ids(superseded):
        needs_rewrite = col("loaded_in").isin(load_ids)
        version_update = {"loaded_in": lit(snapshot.version + 1)}
        records = (
            raw_records(snapshot).filter(needs_rewrite).withColumns(version_update)
        )
        store.publish(
            _build_replacement_changes(
                snapshot,
                tables.filter(needs_rewrite).withColumns(version_update),
                records,
            ),
            snapshot,
        )
    store.discard_unused()


def filter_unloaded_archives(archives: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the archives that no earlier run accepted, including rejected ones, since the limits may have changed."""
    if "archive_runs" not in snapshot:
        return archives
    accepted = snapshot.read("archive_runs").filter(~_is_refused())
    return archives.join(accepted.select("archive_id"), "archive_id", "left_anti")


def classify_extract_runs(
    snapshot: Snapshot,
    allow_stale: bool = False,
    works_table: str = WORKS_TABLE,
    areas_table: str = AREAS_TABLE,
) -> DataFrame:
    """Classify the extract run of each processed archive as ``refreshed``, ``stale`` or ``failed``.

    A run is stale only if ``allow_stale`` is set, the fetch failed, its feed already had both tables, and both are
    still readable. ``works_archive_id`` and ``areas_archive_id`` identify each table's source archive after the run.
    """
    works_archive_id = when(array_contains("tables", works_table), col("archive_id"))
    areas_archive_id = when(array_contains("tables", areas_table), col("archive_id"))
    runs = with_previous(
        snapshot.read("archive_runs"),
        ["feed_id"],
        LANDING_ORDER,
        {"works": works_archive_id, "areas": areas_archive_id},
    )
    can_fall_back = lit(False)
    if allow_stale:
        runs = runs.join(
            materialize(
                check_feed_readability(snapshot, works_table, areas_table), "probes"
            ),
            "feed_id",
            "left",
        )
        fetch_failed = arrays_overlap("reasons", lit(list(FETCH_FAILURES)))
        can_fall_back = (
            fetch_failed
            & col("works").isNotNull()
            & col("areas").isNotNull()
            & col("readable")
        )
    return runs.select(
        "archive_id",
        "feed_id",
        "landed_at",
        when(~_is_refused(), "refreshed")
        .when(can_fall_back, "stale")
        .otherwise("failed")
        .alias("outcome"),
        coalesce(works_archive_id, "works").alias("works_archive_id"),
        coalesce(areas_archive_id, "areas").alias("areas_archive_id"),
    )


def check_feed_readability(snapshot: Snapshot, *table_names: str) -> DataFrame:
    """Return the ``feed_id`` of each feed with all the given tables, and whether all their records are ``readable``.

    A single job counts the records of every table, skipping missing and corrupt files. An empty table is readable.
    """
    records = snapshot.read("raw_records", skip_unreadable=True).filter(
        _in_tables(*table_names)
    )
    tables = snapshot.read("raw_tables").filter(col("table_name").isin(*table_names))
    table_counts = tables.join(
        records.groupBy(*_LOADED_KEY).agg(count("cells").alias("found")),
        _LOADED_KEY,
        "left",
    )
    readable = bool_and(coalesce("found", lit(0)) == col("record_count")).alias(
        "readable"
    )
    feeds = table_counts.groupBy("feed_id").agg(readable, count("*").alias("tables"))
    return feeds.filter(col("tables") == len(set(table_names))).drop("tables")


def raw_records(
    snapshot: Snapshot, table_name: str | None = None, tables: DataFrame | None = None
) -> DataFrame:
    """Return the published records joined to their ``raw_tables`` metadata.

    If ``table_name`` is set, only its partition is read. Pass ``tables`` to use a filtered or enriched ``raw_tables``.
    """
    records = snapshot.read("raw_records")
    records = records if table_name is None else records.filter(_in_tables(table_name))
    return join_salted(
        records,
        snapshot.read("raw_tables") if tables is None else tables,
        _LOADED_KEY,
        "inner",
    )


def raw_header(snapshot: Snapshot, feed_id: Any, table_name: str) -> list[str | None]:
    """Return the header of one feed's table."""
    return _get_table_metadata(snapshot, feed_id, table_name).header


def read_raw_table(snapshot: Snapshot, feed_id: Any, table_name: str) -> DataFrame:
    """Read one feed's table as ``load_ord`` (the record's position in its file) plus a string column per header field."""
    metadata = _get_table_metadata(snapshot, feed_id, table_name)
    is_current = (
        _in_tables(table_name)
        & (col("feed_id") == feed_id)
        & (col("loaded_in") == metadata.loaded_in)
    )
    cells = (col("cells")[index] for index in range(len(metadata.header)))
    records = (
        snapshot.read("raw_records").filter(is_current).select("record_no", *cells)
    )
    return records.toDF(*unique_names(["load_ord", *metadata.header]))


def raw_table_sizes(snapshot: Snapshot) -> DataFrame:
    """Return each published table's source archive and its column, record and null cell counts in the store."""
    counts = (
        raw_records(snapshot)
        .groupBy(*TABLE_KEY)
        .agg(
            count("*").alias("record_count"),
            F.sum(count_null_cells()).alias("null_cells"),
        )
    )
    tables = snapshot.read("raw_tables").select(
        *TABLE_KEY, "archive_id", size("header").alias("column_count")
    )
    return tables.join(counts, TABLE_KEY, "left").fillna(
        0, ["record_count", "null_cells"]
    )


def load_landed_archives(spark: SparkSession, data_dir: str) -> Store:
    """Load all landed archives into a new scratch store and return it."""
    store = create_scratch_store(spark, data_dir)
    ingest(store, read_table(spark, data_dir, "landed_archives"))
    return store


def ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed archives, and return every field of the published tables."""
    return explode_cells(
        raw_records(load_landed_archives(spark, data_dir).snapshot()),
        *TABLE_KEY,
        "archive_id",
    )


def ingest_with_stale_fallback(
    spark: SparkSession, data_dir: str, allow_stale: bool = True
) -> DataFrame:
    """Load all landed archives, and return each run's outcome and the feed's source archives after that run."""
    return classify_extract_runs(
        load_landed_archives(spark, data_dir).snapshot(), allow_stale
    ).drop("landed_at")


def refused_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per archive and rejection reason, including errors detected only during extraction."""
    runs = stage_archives(read_table(spark, data_dir, "landed_archives")).runs
    return runs.select("archive_id", "feed_id", explode("reasons").alias("reason"))


def retire_superseded_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed archives in two batches, retiring superseded data after each, and report every table version.

    ``stored_records`` is counted across all record files left in the store, including those not visible to readers.
    """
    archives = read_table(spark, data_dir, "landed_archives")
    store = create_scratch_store(spark, data_dir)
    versions = []
    landed_micros = epoch_micros("landed_at")
    median_micros = archives.agg(percentile_approx(landed_micros, 0.5)).first()[0] or 0
    for batch_filter in (landed_micros <= median_micros, landed_micros > median_micros):
        versions_path = new_scratch_path(spark, "versions")
        with scratch_scope(spark):
            staged = stage_archives(archives.filter(batch_filter))
            publish_archives(store, staged)
            batch_versions = staged.load.files.select(
                *TABLE_KEY, *LANDING_ORDER, "record_count"
            )
            versions.append(write_and_read(batch_versions, versions_path))
        retire_superseded(store)

    all_versions = union_all(versions).withColumn(
        "age", struct(-landed_micros, bitwise_not("archive_id"))
    )
    version_history = with_previous(
        all_versions, TABLE_KEY, ["age"], {"replaced_by": col("archive_id")}
    )
    stored_counts = (
        _records_on_storage(store).groupBy("archive_id", "table_name").count()
    )
    return version_history.join(
        stored_counts, ["archive_id", "table_name"], "left"
    ).select(
        "archive_id",
        "table_name",
        "feed_id",
        col("record_count").alias("loaded_records"),
        "replaced_by",
        coalesce("count", lit(0)).alias("stored_records"),
    )


def feed_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Load all landed archives, and report each feed's freshness and whether its two tables come from the same dump.

    ``days_behind`` is measured from a feed's last refresh to ``as_of``, by default the latest landing date of any feed.
    """
    snapshot = load_landed_archives(spark, data_dir).snapshot()
    as_of_date = (
        as_of.date()
        if as_of
        else snapshot.read("archive_runs")
        .agg(F.max("landed_at").cast("date"))
        .first()[0]
    )
    runs = classify_extract_runs(snapshot, allow_stale=True)
    is_refreshed = col("outcome") == "refreshed"
    landing_order = struct(*LANDING_ORDER)
    last_refresh = F.max(when(is_refreshed, col("landed_at")))
    return runs.groupBy("feed_id").agg(
        count("*").alias("runs"),
        count_if(is_refreshed).alias("refreshes"),
        max_by("outcome", landing_order).alias("last_outcome"),
        last_refresh.alias("last_refreshed_at"),
        datediff(lit(as_of_date).cast("date"), last_refresh.cast("date")).alias(
            "days_behind"
        ),
        max_by(col("works_archive_id") == col("areas_archive_id"), landing_order).alias(
            "from_one_dump"
        ),
    )


def _build_replacement_changes(
    snapshot: Snapshot, tables: DataFrame, records: DataFrame
) -> dict[str, DataFrame | RollingAppend]:
    """Build the changes that upsert ``tables``, append their ``records`` and drop unreferenced loads."""
    tables = tables.select(*_LOADED_KEY, "landed_at", "header", "record_count")
    retained_load_ids = []
    if "raw_tables" in snapshot:
        unchanged_tables = snapshot.read("raw_tables").join(
            tables, TABLE_KEY, "left_anti"
        )
        tables = tables.unionByName(unchanged_tables)
        retained_load_ids = _distinct_load_ids(unchanged_tables)
    partition_col = substring("table_name", 1, _PARTITION_VALUE_MAX_LENGTH).alias(
        "shelf"
    )
    sorted_records = records.select(
        *_LOADED_KEY, "record_no", "cells", partition_col
    ).sortWithinPartitions("shelf", "feed_id")
    return {
        "raw_records": RollingAppend(sorted_records, ["shelf"], retained_load_ids),
        "raw_tables": tables,
    }


def _distinct_load_ids(df: DataFrame) -> list[int]:
    """Collect the distinct ``loaded_in`` values. There is at most one per ``raw_records`` part in the manifest."""
    return [row.loaded_in for row in df.select("loaded_in").distinct().collect()]


def _records_on_storage(store: Store) -> DataFrame:
    pattern = f"{escape_glob(store.root)}/data/*/rows/shelf=*"
    published = store.read("raw_records")
    if not FileSystem(store.spark, store.root).count_matches(pattern):
        return published
    return (
        store.spark.read.schema(published.schema)
        .option("recursiveFileLookup", True)
        .parquet(pattern)
    )


def _get_table_metadata(snapshot: Snapshot, feed_id: Any, table_name: str) -> Row:
    table_filter = (col("feed_id") == feed_id) & (col("table_name") == table_name)
    metadata = snapshot.read("raw_tables").filter(table_filter).first()
    if metadata is None:
        raise MissingTable(f"feed {feed_id!r} has no table {table_name!r}")
    return metadata


def _in_tables(*table_names: str) -> Column:
    return col("shelf").isin(
        [name[:_PARTITION_VALUE_MAX_LENGTH] for name in table_names]
    ) & col("table_name").isin(*table_names)


def _is_refused() -> Column:
    return size("reasons") > 0
