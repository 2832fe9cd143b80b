"""Streaming jobs that monitor the lookup service's responses.

These are stateful aggregations whose changed rows are upserted into the store. By default there is no watermark, so
state is retained for the lifetime of the checkpoint. A long-running monitor should set ``horizon``, the watermark
delay: it then evicts older state and drops responses that arrive behind the watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from canteiro.arguments import require_at_least
from canteiro.functions.dates import epoch_micros, from_epoch_micros
from canteiro.functions.responses import RETRYABLE_STATUSES, THROTTLED_STATUS
from canteiro.operators.lookups import (
    FIRST_PASS_MAX_ATTEMPTS,
    RETRY_PASS_MAX_ATTEMPTS,
    classify_attempts,
)
from canteiro.operators.merge import Delta
from canteiro.operators.ordering import with_previous
from canteiro.operators.skew import join_salted, drop_nearby_duplicates
from canteiro.plans.enrich import FIRST_PASS
from canteiro.plans.responses import CALL_KEY
from canteiro.schemas import FAILED, RETRY
from canteiro.sources.store import Store
from canteiro.sources.tables import read_table, create_scratch_store
from canteiro.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    replay_table,
    start_foreach_batch,
)

HEALTH_WINDOW = timedelta(minutes=15)
OUTAGE_GAP = timedelta(seconds=60)

_SLOT_KEY = ["kind", "window_start"]


def start_outcome_tracking(
    responses: DataFrame,
    checkpoint: str,
    store: Store,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``lookup_states``: the current state of each lookup, from responses that may arrive out of order.

    A lookup's state is its terminal response with the lowest attempt number and a bitmask of the attempts seen.
    Duplicate responses change neither, so no deduplication state is needed.
    """
    max_attempts = when(
        col("pass_no") == FIRST_PASS, FIRST_PASS_MAX_ATTEMPTS
    ).otherwise(RETRY_PASS_MAX_ATTEMPTS)
    within_limit = col("attempt").between(1, max_attempts)
    decision = when(
        within_limit & (col("verdict") != RETRY),
        struct("attempt", "verdict", "responded_at"),
    )
    attempt_bit = when(
        within_limit, call_function("shiftleft", lit(1), col("attempt"))
    ).otherwise(0)
    lookups = (
        classify_attempts(responses)
        .groupBy("cnpj", "pass_no")
        .agg(
            F.min(decision).alias("decision"),
            bit_count(bit_or(attempt_bit)).alias("attempts_seen"),
        )
    )
    fallback_outcome = when(col("attempts_seen") == max_attempts, FAILED).otherwise(
        "pending"
    )
    states = lookups.select(
        "cnpj",
        "pass_no",
        coalesce("decision.verdict", fallback_outcome).alias("outcome"),
        col("decision.attempt").alias("decided_by"),
        col("decision.responded_at").alias("decided_at"),
        "attempts_seen",
    )
    return _upsert_stream(
        states, store, "lookup_states", ["cnpj", "pass_no"], checkpoint, trigger
    )


def start_health_monitor(
    responses: DataFrame,
    checkpoint: str,
    store: Store,
    window: timedelta = HEALTH_WINDOW,
    horizon: timedelta | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``lookup_health``: call, throttling, failure and latency metrics per tumbling window."""
    status = col("http_status")
    calls = _deduplicate_and_window_calls(
        responses.select(*CALL_KEY, "responded_at", status, "latency_ms"),
        window,
        horizon,
    )
    metrics = calls.groupBy("window").agg(
        count("*").alias("calls"),
        count_if(status.isin(200, 404)).alias("answered"),
        count_if(status == THROTTLED_STATUS).alias("throttled"),
        count_if(status.between(500, 599)).alias("server_errors"),
        count_if(status.isNull()).alias("transport_failures"),
        avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    return _upsert_stream(
        _with_window_start(metrics),
        store,
        "lookup_health",
        ["window_start"],
        checkpoint,
        trigger,
    )


def start_outage_monitor(
    responses: DataFrame,
    checkpoint: str,
    store: Store,
    gap: timedelta = OUTAGE_GAP,
    horizon: timedelta | None = None,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``failure_slots``, the input to :func:`outage_spans`: failed calls per kind, CNPJ and time slot.

    A session window would send all failures of a kind to one task. Tumbling windows of length ``gap`` are distributed
    across all tasks, and the calls within one always belong to the same span.
    """
    require_at_least(0, gap=gap.total_seconds())
    status = col("http_status")
    kind = (
        when(status == THROTTLED_STATUS, "throttled").otherwise("failing").alias("kind")
    )
    failures = responses.filter(status.isNull() | status.isin(*RETRYABLE_STATUSES))
    calls = _deduplicate_and_window_calls(
        failures.select(*CALL_KEY, "responded_at", kind),
        max(gap, timedelta.resolution),
        horizon,
    )
    slots = calls.groupBy("window", "kind", "cnpj").agg(
        F.min("responded_at").alias("started_at"),
        F.max("responded_at").alias("ended_at"),
        count("*").alias("calls"),
    )
    return _upsert_stream(
        _with_window_start(slots),
        store,
        "failure_slots",
        [*_SLOT_KEY, "cnpj"],
        checkpoint,
        trigger,
    )


def outage_spans(failure_slots: DataFrame, gap: timedelta = OUTAGE_GAP) -> DataFrame:
    """Sessionize failure slots into outage spans per kind, starting a new span after more than ``gap`` of inactivity.

    ``gap`` must be at least the gap used by the monitor.
    """
    time_bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    slots = failure_slots.groupBy(*_SLOT_KEY).agg(*time_bounds)
    slots = with_previous(
        slots, ["kind"], ["window_start"], {"last_call": col("ended_at")}
    )
    idle_micros = epoch_micros("started_at") - epoch_micros("last_call")
    span_start = when(
        idle_micros.isNull() | (idle_micros > gap // timedelta.resolution),
        col("window_start"),
    )
    slots = with_previous(slots, ["kind"], ["window_start"], {"open_span": span_start})
    spans = slots.select(*_SLOT_KEY, coalesce(span_start, "open_span").alias("span"))
    return (
        join_salted(failure_slots, spans, _SLOT_KEY, "inner")
        .groupBy("kind", "span")
        .agg(
            *time_bounds,
            F.sum("calls").alias("calls"),
            count_distinct("cnpj").alias("companies"),
        )
        .drop("span")
    )


def stream_lookup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged responses through outcome tracking, and return every lookup's final state."""
    return _replay_responses(spark, data_dir, start_outcome_tracking).read(
        "lookup_states"
    )


def stream_lookup_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged responses through the health monitor, and return the metrics per window."""
    return _replay_responses(spark, data_dir, start_health_monitor).read(
        "lookup_health"
    )


def stream_outage_spans(
    spark: SparkSession, data_dir: str, gap: timedelta = OUTAGE_GAP
) -> DataFrame:
    """Replay the logged responses through the outage monitor, and return the throttling and failure spans."""
    store = _replay_responses(spark, data_dir, partial(start_outage_monitor, gap=gap))
    return outage_spans(store.compact("failure_slots").read("failure_slots"), gap)


def _deduplicate_and_window_calls(
    responses: DataFrame, window: timedelta, horizon: timedelta | None
) -> DataFrame:
    """Deduplicate calls and add their ``window``. Event time is treated as UTC, since watermarks need a time zone."""

    def to_interval(duration: timedelta) -> str:
        return f"{duration // timedelta.resolution} microseconds"

    calls = drop_nearby_duplicates(responses).withColumn(
        "moment", timestamp_micros(epoch_micros("responded_at"))
    )
    if horizon is not None:
        calls = calls.withWatermark("moment", to_interval(horizon))
    return calls.dropDuplicates([*CALL_KEY, "moment"]).withColumn(
        "window", F.window("moment", to_interval(window))
    )


def _with_window_start(df: DataFrame) -> DataFrame:
    return df.select(
        from_epoch_micros(unix_micros("window.start")).alias("window_start"), "*"
    ).drop("window")


def _upsert_stream(
    updates: DataFrame,
    store: Store,
    table: str,
    key: Sequence[str],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    store.ensure_tables({table: updates.schema})
    return start_foreach_batch(
        updates,
        lambda batch: store.merge({table: Delta(batch, key)}),
        checkpoint,
        trigger,
    )


def _replay_responses(
    spark: SparkSession, data_dir: str, start_query: Callable[..., StreamingQuery]
) -> Store:
    store = create_scratch_store(spark, data_dir)
    replay_table(
        read_table(spark, data_dir, "lookup_responses"),
        partial(start_query, store=store),
    )
    return store
