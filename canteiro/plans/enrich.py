"""Enrich, retry and refresh jobs that keep ``companies`` and ``partners`` in sync with the lookup service.

The company table also serves as the job checkpoint. Every key that was looked up has a row, including failures, so
an interrupted run can be restarted. Companies and partners are always updated in a single commit.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from canteiro.arguments import require_at_least
from canteiro.functions.dates import utc_timestamp_literal
from canteiro.operators.lookups import (
    FIRST_PASS_MAX_ATTEMPTS,
    RETRY_PASS_MAX_ATTEMPTS,
    explode_partners,
    lookup_join,
    project_company,
)
from canteiro.operators.merge import Delta, union_all
from canteiro.operators.ordering import number_rows
from canteiro.operators.register import (
    anti_join_new,
    distinct_keys,
    filter_since,
    filter_status,
    partner_counts,
)
from canteiro.operators.skew import join_salted
from canteiro.schemas import COMPANIES, FAILED, NOT_FOUND, OK, PARTNER_DETAILS, PARTNERS
from canteiro.scratch import materialize_with_metrics, scratch_scope
from canteiro.sources.fetch import Provider, recorded_provider
from canteiro.sources.store import Snapshot, Store
from canteiro.sources.tables import read_table, create_scratch_store

log = logging.getLogger(__name__)

TARGET_SCHEMAS = {"companies": COMPANIES, "partners": PARTNERS}
COMPANY_KEY = ["cnpj"]

# The built-in queries replay a response log as of REPLAY_TIME: initial lookups use pass 1, retries use pass 2 onward.
FIRST_PASS = 1
RETRY_PASS = 2
REPLAY_TIME = datetime(2026, 2, 1)
REFRESH_BEFORE = datetime(2025, 7, 1)

# Called after each commit with the number of processed keys and the total number of keys.
ProgressCallback = Callable[[int, int], None]


@dataclass(frozen=True)
class LookupCounts:
    """Number of keys a job looked up, in total and by status."""

    keys: int = 0
    ok: int = 0
    not_found: int = 0
    failed: int = 0

    def __add__(self, other: LookupCounts) -> LookupCounts:
        return LookupCounts(
            *(left + right for left, right in zip(astuple(self), astuple(other)))
        )


def look_up(
    keys: DataFrame, provider: Provider, max_attempts: int
) -> tuple[DataFrame, LookupCounts]:
    """Look up distinct ``keys`` and materialize the outcomes so that both tables derive from the same responses."""
    require_at_least(1, max_attempts=max_attempts)
    status = col("status_consulta")
    outcomes, counts = materialize_with_metrics(
        lookup_join(keys, provider(keys, max_attempts), max_attempts),
        "outcomes",
        keys=count("*"),
        ok=count_if(status == OK),
        not_found=count_if(status == NOT_FOUND),
        failed=count_if(status == FAILED),
    )
    return outcomes, LookupCounts(**counts)


def enrich_new(
    store: Store,
    works: DataFrame,
    provider: Provider,
    max_attempts: int = FIRST_PASS_MAX_ATTEMPTS,
    now: datetime | None = None,
    batch_size: int | None = None,
    on_progress: ProgressCallback | None = None,
) -> LookupCounts:
    """Look up the owners of ``works`` that have no company row, insert their rows and append their partners.

    If ``batch_size`` is set, keys are committed in batches of that size, so an interruption loses at most one batch.
    """
    snapshot = store.ensure_tables(TARGET_SCHEMAS)
    keys = anti_join_new(distinct_keys(works), snapshot.read("companies")).select(
        "cnpj"
    )
    job = _LookupJob(
        "new",
        provider,
        max_attempts,
        partial(_build_append_deltas, now=now),
        batch_size,
        on_progress,
    )
    return job.run(store, snapshot, keys)


def retry_failed(
    store: Store,
    provider: Provider,
    max_attempts: int = RETRY_PASS_MAX_ATTEMPTS,
    now: datetime | None = None,
    batch_size: int | None = None,
    on_progress: ProgressCallback | None = None,
) -> LookupCounts:
    """Retry the failed keys, upserting each company row and replacing the partners of those that succeed."""
    snapshot = store.ensure_tables(TARGET_SCHEMAS)
    job = _LookupJob(
        "retried",
        provider,
        max_attempts,
        partial(_build_upsert_deltas, now=now),
        batch_size,
        on_progress,
    )
    return job.run(store, snapshot, _failed_keys(snapshot))


def retry_in_passes(
    store: Store,
    providers: Iterable[Provider],
    max_attempts: int = RETRY_PASS_MAX_ATTEMPTS,
    now: datetime | None = None,
) -> list[DataFrame]:
    """Retry with each provider in turn until no failed keys remain, and return the outcomes of each pass.

    Each pass takes its keys from the previous pass, so the company table is scanned only once.
    """
    snapshot = store.ensure_tables(TARGET_SCHEMAS)
    keys, pass_outcomes = _failed_keys(snapshot), []
    for provider in providers:
        outcomes, counts = look_up(keys, provider, max_attempts)
        if counts.keys:
            snapshot = store.merge(_build_upsert_deltas(outcomes, now), snapshot)
        pass_outcomes.append(outcomes)
        log.info("retry %d: %d keys left", len(pass_outcomes), counts.failed)
        if not counts.failed:
            break
        keys = filter_status(outcomes, FAILED).select("cnpj")
    return pass_outcomes


def refresh_stale(
    store: Store,
    provider: Provider,
    before: datetime,
    max_attempts: int = FIRST_PASS_MAX_ATTEMPTS,
    now: datetime | None = None,
) -> LookupCounts:
    """Refresh companies last looked up earlier than ``before``. Only successful lookups overwrite existing rows."""
    snapshot = store.ensure_tables(TARGET_SCHEMAS)
    stale_keys = (
        snapshot.read("companies")
        .filter(col("data_consulta") < utc_timestamp_literal(before))
        .select("cnpj")
    )
    with scratch_scope(store.spark):
        outcomes, counts = look_up(stale_keys, provider, max_attempts)
        if counts.ok:
            store.merge(
                _build_upsert_deltas(filter_status(outcomes, OK), now), snapshot
            )
    log.info("refreshed %d of %d aged companies", counts.ok, counts.keys)
    return counts


def companies_with_partner_counts(snapshot: Snapshot) -> DataFrame:
    """Return the stored companies with their partner count in ``partner_rows``."""
    counts = partner_counts(snapshot.read("partners"))
    return (
        snapshot.read("companies")
        .join(counts, "cnpj", "left")
        .fillna(0, ["partner_rows"])
    )


def response_log_provider(spark: SparkSession, data_dir: str, pass_no: int) -> Provider:
    """Return a provider that replays one pass of the response log in ``data_dir``."""
    return recorded_provider(read_table(spark, data_dir, "lookup_responses"), pass_no)


def enrich_new_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the new owners of the works selected by ``filter_since``, and return the company table."""
    store = create_scratch_store(spark, data_dir, *TARGET_SCHEMAS)
    works = filter_since(read_table(spark, data_dir, "works"))
    enrich_new(
        store,
        works,
        response_log_provider(spark, data_dir, FIRST_PASS),
        now=REPLAY_TIME,
    )
    return companies_with_partner_counts(store.snapshot())


def enrich_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty store, and return its companies left-joined to their partners."""
    store = create_scratch_store(spark, data_dir)
    works = filter_since(read_table(spark, data_dir, "works"))
    enrich_new(
        store,
        works,
        response_log_provider(spark, data_dir, FIRST_PASS),
        now=REPLAY_TIME,
    )
    snapshot = store.ensure_tables(TARGET_SCHEMAS)
    companies = snapshot.read("companies").select(
        "cnpj", "status_consulta", "razao_social"
    )
    partners = snapshot.read("partners")
    with_partners = join_salted(partners, companies, COMPANY_KEY, "inner").withColumn(
        "has_partner", lit(True)
    )
    without_partners = companies.join(
        partners.select("cnpj").distinct(), COMPANY_KEY, "left_anti"
    ).withColumn("has_partner", lit(False))
    combined = with_partners.unionByName(without_partners, allowMissingColumns=True)
    return combined.select(*companies.columns, "has_partner", *PARTNER_DETAILS)


def retry_failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the failed keys once, and return the company table."""
    store = create_scratch_store(spark, data_dir, *TARGET_SCHEMAS)
    retry_failed(
        store, response_log_provider(spark, data_dir, RETRY_PASS), now=REPLAY_TIME
    )
    return companies_with_partner_counts(store.snapshot())


def refresh_old_companies(
    spark: SparkSession, data_dir: str, before: datetime = REFRESH_BEFORE
) -> DataFrame:
    """Refresh the stale companies, and return the company table."""
    store = create_scratch_store(spark, data_dir, *TARGET_SCHEMAS)
    refresh_stale(
        store,
        response_log_provider(spark, data_dir, FIRST_PASS),
        before,
        now=REPLAY_TIME,
    )
    return companies_with_partner_counts(store.snapshot())


def retry_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged retry passes, and return each failed key's final status, pass count and call count."""
    store = create_scratch_store(spark, data_dir, *TARGET_SCHEMAS)
    failed_keys = _failed_keys(store.snapshot())
    responses = read_table(spark, data_dir, "lookup_responses")
    pass_numbers = _passes_to_run(responses, failed_keys)
    pass_outcomes = retry_in_passes(
        store, (recorded_provider(responses, n) for n in pass_numbers), now=REPLAY_TIME
    )

    # Every pass before a key's last one failed, so a skipped pass counts as the maximum number of attempts.
    unused_attempts = RETRY_PASS_MAX_ATTEMPTS - coalesce(
        "decided_by", lit(RETRY_PASS_MAX_ATTEMPTS)
    )
    pass_stats = [
        failed_keys.select("cnpj", lit(0).alias("passes"), lit(0).alias("unspent"))
    ]
    for pass_no, outcomes in zip(pass_numbers, pass_outcomes):
        pass_stats.append(
            outcomes.select(
                "cnpj",
                lit(pass_no - FIRST_PASS).alias("passes"),
                unused_attempts.alias("unspent"),
            )
        )
    call_count = F.max("passes").cast("long") * RETRY_PASS_MAX_ATTEMPTS - F.sum(
        "unspent"
    )
    retry_stats = (
        union_all(pass_stats)
        .groupBy("cnpj")
        .agg(F.max("passes").alias("passes"), call_count.alias("calls"))
    )
    companies = companies_with_partner_counts(store.snapshot())
    return companies.select(
        "cnpj", "status_consulta", "razao_social", "partner_rows"
    ).join(retry_stats, COMPANY_KEY)


def _passes_to_run(responses: DataFrame, failed_keys: DataFrame) -> list[int]:
    """Return the sorted numbers of the logged retry passes that contain a failed key, plus the last retry pass."""
    retries = responses.filter(col("pass_no") >= RETRY_PASS).select("cnpj", "pass_no")
    matching_passes = join_salted(
        retries, failed_keys, COMPANY_KEY, "left_semi"
    ).select("pass_no")
    pass_numbers = (
        matching_passes.union(retries.agg(F.max("pass_no"))).dropna().distinct()
    )
    return sorted(row.pass_no for row in pass_numbers.collect())


def _failed_keys(snapshot: Snapshot) -> DataFrame:
    return filter_status(snapshot.read("companies"), FAILED).select("cnpj")


def _build_append_deltas(outcomes: DataFrame, now: datetime | None) -> dict[str, Delta]:
    return {
        "companies": Delta(project_company(outcomes, now)),
        "partners": Delta(explode_partners(outcomes)),
    }


def _build_upsert_deltas(outcomes: DataFrame, now: datetime | None) -> dict[str, Delta]:
    return {
        "companies": Delta(project_company(outcomes, now), COMPANY_KEY),
        "partners": Delta(
            explode_partners(outcomes), COMPANY_KEY, drops=filter_status(outcomes, OK)
        ),
    }


@dataclass(frozen=True)
class _LookupJob:
    """Looks up keys in batches and commits the deltas that ``changes`` builds from each batch's outcomes."""

    label: str
    provider: Provider
    max_attempts: int
    changes: Callable[[DataFrame], dict[str, Delta]]
    batch_size: int | None
    on_progress: ProgressCallback | None

    def run(self, store: Store, snapshot: Snapshot, keys: DataFrame) -> LookupCounts:
        require_at_least(1, max_attempts=self.max_attempts)
        processed = LookupCounts()
        with scratch_scope(store.spark):
            batches, total = self._split(keys)
            log.info("%d %s keys to look up", total, self.label)
            for batch in batches:
                outcomes, counts = look_up(batch, self.provider, self.max_attempts)
                snapshot = store.merge(self.changes(outcomes), snapshot)
                processed += counts
                log.info(
                    "%d of %d %s keys processed", processed.keys, total, self.label
                )
                if self.on_progress:
                    self.on_progress(processed.keys, total)
        return processed

    def _split(self, keys: DataFrame) -> tuple[Iterable[DataFrame], int]:
        """Return the non-empty batches and the key count. Keys are written sorted, so a batch reads only its range."""
        batch_size = self.batch_size
        if batch_size is None:
            pending, metrics = materialize_with_metrics(
                keys, "pending-keys", keys=count("*")
            )
            return [pending] if metrics["keys"] else [], metrics["keys"]
        require_at_least(1, batch_size=batch_size)
        pending, metrics = materialize_with_metrics(
            number_rows(keys, COMPANY_KEY, "place"), "pending-keys", keys=count("*")
        )
        batch_filters = (
            col("place").between(offset + 1, offset + batch_size)
            for offset in range(0, metrics["keys"], batch_size)
        )
        return (
            pending.filter(batch_filter).drop("place") for batch_filter in batch_filters
        ), metrics["keys"]
