"""Streaming jobs that keep the raw, base and company tables up to date.

Their state is the stored table itself. Each batch is compared with the latest snapshot and only changes are applied,
so late, out-of-order and replayed data is safe, and commit size scales with the batch rather than the table.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from canteiro.functions.names import named
from canteiro.operators.conform import conform_schema
from canteiro.operators.latest import last_per_key
from canteiro.operators.merge import Delta, upsert_latest
from canteiro.operators.register import CUTOFF, filter_since
from canteiro.operators.sizing import estimated_bytes, small_task_session
from canteiro.plans.enrich import (
    FIRST_PASS,
    COMPANY_KEY,
    REPLAY_TIME,
    TARGET_SCHEMAS,
    companies_with_partner_counts,
    enrich_new,
    response_log_provider,
)
from canteiro.plans.ingest import ingest, raw_table_sizes
from canteiro.schemas import COMPANIES
from canteiro.scratch import materialize
from canteiro.sources.archives import ArchiveLimits
from canteiro.sources.fetch import Provider
from canteiro.sources.store import Store
from canteiro.sources.tables import read_table, create_scratch_store
from canteiro.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    replay_table,
    start_foreach_batch,
)

# Once a batch's latest areas reach this fraction of the base table's stored size, a full rewrite is cheaper.
_REWRITE_THRESHOLD = 0.02


def start_enrichment(
    works: DataFrame,
    checkpoint: str,
    store: Store,
    provider: Provider,
    cutoff: date = CUTOFF,
    now: datetime | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Look up the new owners in a stream of works, committing companies and partners per micro-batch."""
    store.ensure_tables(TARGET_SCHEMAS)
    owners = filter_since(works, cutoff).select("owner_id")
    return start_foreach_batch(
        owners,
        lambda batch: enrich_new(store, batch, provider, now=now),
        checkpoint,
        trigger,
    )


def start_ingest(
    archives: DataFrame,
    checkpoint: str,
    store: Store,
    limits: ArchiveLimits = ArchiveLimits(),
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Refresh each feed's raw tables from the latest valid dump in a stream of archives."""
    return start_foreach_batch(
        archives, lambda batch: ingest(store, batch, limits), checkpoint, trigger
    )


def start_base_upkeep(
    areas: DataFrame,
    checkpoint: str,
    store: Store,
    works: DataFrame,
    cutoff: date = CUTOFF,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``live_base`` with each work's most recently loaded record from a stream of areas.

    The table is initialized from ``works`` filtered by ``cutoff``, with null area columns and sorted by id within
    files. It tracks the ``load_ord`` of each row's area record. After initialization, ``works`` is not read again.

    A small batch writes only the rows that it changes. A large one rewrites the table in a single join, so that
    later batches and readers do not have to shuffle all the superseded rows again.
    """
    if "live_base" not in store.snapshot():
        null_cols = {
            field.name: lit(None).cast(field.dataType)
            for field in areas.schema
            if field.name != "work_id"
        }
        recent_works = filter_since(works, cutoff).drop("load_ord")
        store.replace_table(
            "live_base",
            recent_works.withColumns(null_cols).sortWithinPartitions("work_id"),
        )

    def commit_batch(batch: DataFrame) -> None:
        snapshot = store.snapshot()
        base = replace(
            snapshot, spark=small_task_session(store.spark, snapshot.read("live_base"))
        ).read("live_base")
        latest_areas = _get_latest_areas(batch)
        if estimated_bytes(latest_areas) >= _REWRITE_THRESHOLD * estimated_bytes(base):
            store.publish(
                {"live_base": _apply_area_updates(base, latest_areas)}, snapshot
            )
        else:
            updates = materialize(
                get_area_updates(base, latest_areas), "updated-base-rows"
            )
            store.merge(
                {
                    "live_base": Delta(
                        updates, ["work_id"], updates.select("work_id").distinct()
                    )
                },
                snapshot,
            )

    return start_foreach_batch(areas, commit_batch, checkpoint, trigger)


def get_area_updates(base: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the rows of ``base`` that have a newer record in ``areas``, updated with that record.

    The batch is deduplicated and materialized first, so Spark knows its size and can broadcast it to avoid shuffling
    the base table.
    """
    latest_areas = _get_latest_areas(areas)
    works = base.withColumn("_applied", col("load_ord")).drop(
        *latest_areas.drop("work_id").columns
    )
    is_newer = col("_applied").isNull() | (col("load_ord") > col("_applied"))
    return works.join(latest_areas, "work_id").filter(is_newer).select(*base.columns)


def _get_latest_areas(areas: DataFrame) -> DataFrame:
    return materialize(last_per_key(areas, ["work_id"], ["load_ord"]), "batch-areas")


def _apply_area_updates(base: DataFrame, latest_areas: DataFrame) -> DataFrame:
    """Return all of ``base``, updated from ``latest_areas`` (one row per work) where newer. Both sides may be large."""
    area = col("_area")
    area_columns = latest_areas.drop("work_id").columns
    candidates = latest_areas.select(
        "work_id", struct(*map(named, area_columns)).alias("_area")
    )
    is_newer = area.isNotNull() & (
        col("load_ord").isNull() | (area["load_ord"] > col("load_ord"))
    )
    updates = {
        name: when(is_newer, area[name]).otherwise(named(name)) for name in area_columns
    }
    return (
        base.hint("merge")
        .join(candidates, "work_id", "left")
        .withColumns(updates)
        .select(*map(named, base.columns))
    )


def start_company_upserts(
    incoming: DataFrame, checkpoint: str, store: Store, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert a stream of untyped company rows, keeping the most recent lookup for each key.

    Ties are broken by the higher ``row_no``, which the table therefore stores in addition to its 20 columns.
    """
    existing = store.ensure_tables({"companies": COMPANIES}).read("companies")
    if "row_no" not in existing.columns:
        store.replace_table(
            "companies", existing.withColumn("row_no", lit(None).cast("long"))
        )

    def commit_batch(batch: DataFrame) -> None:
        snapshot = store.snapshot()
        delta = upsert_latest(
            snapshot.read("companies"), batch, COMPANY_KEY, ["data_consulta", "row_no"]
        )
        store.merge({"companies": delta}, snapshot)

    return start_foreach_batch(
        conform_schema(incoming, COMPANIES, keep=["row_no"]),
        commit_batch,
        checkpoint,
        trigger,
    )


def stream_enrich_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the works through streaming enrichment, and return the company table."""
    store = create_scratch_store(spark, data_dir, *TARGET_SCHEMAS)
    provider = response_log_provider(spark, data_dir, FIRST_PASS)
    start_query = partial(
        start_enrichment, store=store, provider=provider, now=REPLAY_TIME
    )
    replay_table(read_table(spark, data_dir, "works"), start_query)
    return companies_with_partner_counts(store.snapshot())


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed archives through streaming ingest, and return the sizes of the published tables."""
    store = create_scratch_store(spark, data_dir)
    replay_table(
        read_table(spark, data_dir, "landed_archives"),
        partial(start_ingest, store=store),
    )
    return raw_table_sizes(store.snapshot())


def stream_maintain_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the area records through base table maintenance, and return the base table."""
    store = create_scratch_store(spark, data_dir)
    start_query = partial(
        start_base_upkeep, store=store, works=read_table(spark, data_dir, "works")
    )
    replay_table(read_table(spark, data_dir, "work_areas"), start_query)
    return store.read("live_base").drop("load_ord")


def stream_upsert_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the incoming company rows through streaming upserts, and return the company table."""
    store = create_scratch_store(spark, data_dir, "companies")
    replay_table(
        read_table(spark, data_dir, "incoming_companies"),
        partial(start_company_upserts, store=store),
    )
    return store.read("companies").select(*COMPANIES.names)
