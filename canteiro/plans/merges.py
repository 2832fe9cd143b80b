"""Merge batches of incoming company and partner rows into the stored tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from canteiro.arguments import require_one_of
from canteiro.operators.conform import conform_schema
from canteiro.operators.merge import (
    Delta,
    append_children,
    insert_ignore,
    replace_children,
    upsert_replace,
)
from canteiro.operators.ordering import with_previous
from canteiro.operators.register import filter_status
from canteiro.plans.enrich import COMPANY_KEY, TARGET_SCHEMAS
from canteiro.schemas import COMPANIES, OK, PARTNERS
from canteiro.sources.store import MAX_PARTS, Snapshot, Store
from canteiro.sources.tables import read_table, create_scratch_store

log = logging.getLogger(__name__)

MODES = ("ignore", "replace")
BATCH_COLUMN = "batch_no"
ARRIVAL_ORDER = [BATCH_COLUMN, "row_no"]


def build_company_delta(snapshot: Snapshot, incoming: DataFrame, mode: str) -> Delta:
    """Build a delta from untyped company rows that inserts the first row per new key or upserts the last row per key."""
    require_one_of(MODES, mode=mode)
    conformed = conform_schema(incoming, COMPANIES, keep=ARRIVAL_ORDER)
    if mode == "ignore":
        return insert_ignore(
            snapshot.read("companies"), conformed, COMPANY_KEY, ARRIVAL_ORDER
        )
    return upsert_replace(conformed, COMPANY_KEY, ARRIVAL_ORDER)


def build_partner_delta(
    incoming: DataFrame, refreshed_by: DataFrame | None = None
) -> Delta:
    """Build a delta from untyped partner rows, first deleting the partners of ``ok`` companies in ``refreshed_by``."""
    conformed = conform_schema(incoming, PARTNERS, keep=[BATCH_COLUMN])
    if refreshed_by is None:
        return append_children(conformed, BATCH_COLUMN)
    return replace_children(
        conformed, filter_status(refreshed_by, OK), COMPANY_KEY, BATCH_COLUMN
    )


def commit_batches(
    store: Store, incoming: Mapping[str, DataFrame], mode: str
) -> Snapshot:
    """Cast the ``incoming`` rows of ``companies``, ``partners`` or both to their schemas, and merge them atomically.

    In ``ignore`` mode existing companies are kept and partners are appended. In ``replace`` mode companies are upserted,
    and those with status ``ok`` have their partners replaced. This is equivalent to applying the batches sequentially.
    """
    require_one_of(MODES, mode=mode)
    for table in incoming:
        require_one_of(TARGET_SCHEMAS, table=table)
    snapshot = store.ensure_tables(TARGET_SCHEMAS)
    companies = incoming.get("companies")
    partners = incoming.get("partners")
    changes = {}
    if companies is not None:
        changes["companies"] = build_company_delta(snapshot, companies, mode)
    if companies is not None and mode == "replace":
        empty_partners = companies.select(BATCH_COLUMN).limit(0)
        changes["partners"] = build_partner_delta(
            empty_partners if partners is None else partners, refreshed_by=companies
        )
    elif partners is not None:
        changes["partners"] = build_partner_delta(partners)
    try:
        committed = store.publish(changes, snapshot)
    except Exception:
        log.error(
            "commit of %s failed; the tables stay at version %d",
            " and ".join(changes),
            snapshot.version,
        )
        raise
    return store.compact(*changes, max_parts=MAX_PARTS, after=committed)


def conform_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the incoming company rows to the company table's schema."""
    return conform_schema(
        read_table(spark, data_dir, "incoming_companies"), COMPANIES, keep=["row_no"]
    )


def insert_ignore_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the incoming rows whose key is new, and return the company table."""
    return _merge_companies(spark, data_dir, "ignore")


def upsert_replace_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last incoming row for each key, and return the company table."""
    return _merge_companies(spark, data_dir, "replace")


def append_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the incoming rows, deduplicated within each batch, and return the partner table."""
    delta = build_partner_delta(read_table(spark, data_dir, "incoming_partners"))
    return (
        create_scratch_store(spark, data_dir, "partners")
        .publish({"partners": delta})
        .read("partners")
    )


def replace_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the partners of every successfully refreshed company, and return the partner table."""
    companies = read_table(spark, data_dir, "incoming_companies")
    delta = build_partner_delta(
        read_table(spark, data_dir, "incoming_partners"), refreshed_by=companies
    )
    return (
        create_scratch_store(spark, data_dir, "partners")
        .publish({"partners": delta})
        .read("partners")
    )


def standing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's registration status changes across successful lookups, which an upsert would overwrite.

    Lookups with an unparseable timestamp sort last, in arrival order, and have a null timestamp in the output.
    """
    existing = read_table(spark, data_dir, "companies")
    lookups = filter_status(
        existing.unionByName(
            conform_companies(spark, data_dir), allowMissingColumns=True
        ),
        OK,
    )
    statuses = lookups.select(
        "cnpj",
        "data_consulta",
        "row_no",
        col("situacao_cadastral").alias("new_standing"),
    )
    lag_cols = {
        "old_standing": col("new_standing"),
        "last_seen_at": col("data_consulta"),
    }
    non_null_statuses = statuses.dropna(subset="new_standing").withColumn(
        "undated", col("data_consulta").isNull()
    )
    changes = with_previous(
        non_null_statuses, COMPANY_KEY, ["undated", "data_consulta", "row_no"], lag_cols
    )
    changes = changes.filter("old_standing != new_standing")
    detected_at = col("data_consulta").alias("changed_by")
    return changes.select(
        "cnpj", "old_standing", "new_standing", "last_seen_at", detected_at
    )


def _merge_companies(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    store = create_scratch_store(spark, data_dir, "companies")
    snapshot = store.snapshot()
    delta = build_company_delta(
        snapshot, read_table(spark, data_dir, "incoming_companies"), mode
    )
    return store.publish({"companies": delta}, snapshot).read("companies")
