"""Table names, schemas and lookup status constants."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Values of ``status_consulta``. ``RETRY`` classifies a single response and is never stored as a status.
OK = "ok"
NOT_FOUND = "nao_encontrado"
FAILED = "erro"
RETRY = "retry"

# Table names and column headers that the jobs require in the source dumps.
WORKS_TABLE = "obras"
AREAS_TABLE = "obras_areas"
WORK_ID_HEADER = "Obra"
REGISTERED_HEADER = "Data de registro"
OWNER_HEADER = "NI do responsável"
AREA_HEADER = "Metragem"


def _build_schema(names: str, **types: DataType) -> StructType:
    """Build a schema from whitespace-separated ``names``. Columns are strings unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


COMPANIES = _build_schema(
    """cnpj razao_social nome_fantasia capital_social logradouro numero bairro municipio uf cep
    situacao_cadastral tipo_estabelecimento porte natureza_juridica email telefone_1 telefone_2
    data_abertura data_consulta status_consulta""",
    capital_social=DoubleType(),
    data_abertura=DateType(),
    data_consulta=TimestampNTZType(),
)

PARTNERS = _build_schema(
    "cnpj nome_socio cnpj_cpf_do_socio qualificacao_socio data_entrada_sociedade faixa_etaria",
    data_entrada_sociedade=DateType(),
)

# Company columns populated by the lookup service, excluding the key and the lookup metadata.
COMPANY_DETAILS = [
    name
    for name in COMPANIES.names
    if name not in ("cnpj", "data_consulta", "status_consulta")
]
PARTNER_DETAILS = [name for name in PARTNERS.names if name != "cnpj"]

TABLES = {
    "works": _build_schema(
        """work_id registered_on owner_id owner_name owner_role work_name started_on linked_work_id
        postcode municipality uf total_area situation"""
    ),
    "work_areas": _build_schema(
        "load_ord work_id category purpose material area_kind area", load_ord=LongType()
    ),
    "companies": COMPANIES,
    "partners": PARTNERS,
    "lookup_responses": _build_schema(
        "cnpj pass_no attempt responded_at latency_ms http_status retry_after body",
        pass_no=IntegerType(),
        attempt=IntegerType(),
        responded_at=TimestampNTZType(),
        latency_ms=IntegerType(),
        http_status=IntegerType(),
    ),
    "landed_archives": _build_schema(
        "archive_id feed_id landed_at announced_bytes content",
        archive_id=LongType(),
        feed_id=LongType(),
        landed_at=TimestampNTZType(),
        announced_bytes=LongType(),
        content=BinaryType(),
    ),
    "landed_csvs": _build_schema(
        "file_id file_name landed_at content",
        file_id=LongType(),
        landed_at=TimestampNTZType(),
        content=BinaryType(),
    ),
}
