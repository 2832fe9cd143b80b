"""Resolve a log of lookup attempts to one outcome per key, and build company and partner rows from the outcomes.

An attempt log has the columns ``cnpj``, ``attempt``, ``http_status`` and ``body``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    try_variant_get,
    when,
)

from canteiro.arguments import require_at_least
from canteiro.functions.dates import iso_date_or_null, utc_timestamp_literal
from canteiro.functions.identifiers import digits_or_null
from canteiro.functions.numbers import number_or_zero
from canteiro.functions.responses import classify_response, extract_payload
from canteiro.operators.conform import conform_schema
from canteiro.schemas import COMPANY_DETAILS, FAILED, PARTNER_DETAILS, PARTNERS, RETRY

# Maximum attempts per key for the initial lookup and for each later retry pass.
FIRST_PASS_MAX_ATTEMPTS = 3
RETRY_PASS_MAX_ATTEMPTS = 10

# Maps company columns to their API payload fields, where the names differ.
PAYLOAD_FIELD_NAMES = {
    "situacao_cadastral": "descricao_situacao_cadastral",
    "tipo_estabelecimento": "descricao_identificador_matriz_filial",
    "telefone_1": "ddd_telefone_1",
    "telefone_2": "ddd_telefone_2",
    "data_abertura": "data_inicio_atividade",
}

_CLEANERS = {
    "capital_social": number_or_zero,
    "cep": digits_or_null,
    "telefone_1": digits_or_null,
    "telefone_2": digits_or_null,
    "data_abertura": iso_date_or_null,
}


def classify_attempts(attempts: DataFrame) -> DataFrame:
    """Add each response's parsed ``payload`` and its classification (``verdict``)."""
    status = col("http_status")
    parsed = attempts.withColumn("payload", extract_payload(status, "body"))
    return parsed.withColumn("verdict", classify_response(status, col("payload")))


def resolve_attempts(
    attempts: DataFrame,
    max_attempts: int,
    by: tuple[str, ...] = ("cnpj",),
    whole_payload: bool = False,
) -> DataFrame:
    """Return one outcome per logged key: ``status_consulta``, ``decided_by``, ``http_status`` and ``payload``.

    Uses the earliest non-retryable attempt within ``max_attempts``; keys without one are marked as failed. Unless
    ``whole_payload`` is set, the payload is pruned to a struct of the stored fields before the shuffle.
    """
    require_at_least(1, max_attempts=max_attempts)
    within_limit = col("attempt").between(1, max_attempts)
    terminal_attempt = when(within_limit & (col("verdict") != RETRY), col("attempt"))
    return (
        classify_attempts(attempts)
        .groupBy(*by)
        .agg(
            coalesce(min_by("verdict", terminal_attempt), lit(FAILED)).alias(
                "status_consulta"
            ),
            F.min(terminal_attempt).alias("decided_by"),
            min_by("http_status", terminal_attempt).alias("http_status"),
            min_by(
                "payload" if whole_payload else _extract_stored_fields(),
                terminal_attempt,
            ).alias("payload"),
        )
    )


def lookup_join(keys: DataFrame, attempts: DataFrame, max_attempts: int) -> DataFrame:
    """Return exactly one outcome for each of the distinct ``keys``. Keys missing from the log are marked as failed."""
    outcomes = keys.select("cnpj").join(
        resolve_attempts(attempts, max_attempts), "cnpj", "left"
    )
    return outcomes.fillna(FAILED, ["status_consulta"])


def project_company(outcomes: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return one company row per outcome. Keys without a payload get null details and a ``capital_social`` of 0.0."""

    def extract_field(name: str) -> Column:
        value = col("payload")[PAYLOAD_FIELD_NAMES.get(name, name)]
        return (_CLEANERS[name](value) if name in _CLEANERS else value).alias(name)

    detail_cols = map(extract_field, COMPANY_DETAILS)
    return outcomes.select(
        "cnpj",
        *detail_cols,
        utc_timestamp_literal(now).alias("data_consulta"),
        "status_consulta",
    )


def explode_partners(outcomes: DataFrame) -> DataFrame:
    """Explode the payloads' partner arrays into deduplicated rows that conform to the ``PARTNERS`` schema."""
    exploded = outcomes.select("cnpj", inline(extract_partners()))
    return conform_schema(exploded, PARTNERS).distinct()


def extract_partners() -> Column:
    """Return the objects in the partner array of ``payload``, with string fields. Non-object elements are skipped."""
    return array_compact("payload.qsa")


def _extract_stored_fields() -> Column:
    company_fields = ",".join(
        f"{PAYLOAD_FIELD_NAMES.get(name, name)}:string" for name in COMPANY_DETAILS
    )
    partner_fields = ",".join(f"{name}:string" for name in PARTNER_DETAILS)
    return try_variant_get(
        "payload", "$", f"struct<{company_fields},qsa:array<struct<{partner_fields}>>>"
    )
