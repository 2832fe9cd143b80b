"""Filters and key derivation for the register's raw works."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, length, lit

from canteiro.functions.dates import register_date
from canteiro.functions.identifiers import COMPANY_DIGITS, company_key, strip_non_digits
from canteiro.functions.names import named

# Works registered before this date are excluded from the base table.
CUTOFF = date(2020, 1, 1)


def filter_since(
    works: DataFrame, cutoff: date = CUTOFF, column: str = "registered_on"
) -> DataFrame:
    """Keep rows whose date string in ``column`` is on or after ``cutoff``. Rows with unparseable dates are dropped."""
    return works.filter(register_date(named(column)) >= lit(cutoff))


def with_registration_day(works: DataFrame, column: str = "registered_on") -> DataFrame:
    """Add ``registered`` by parsing ``column`` as a date. Unparseable values become null."""
    return works.withColumn("registered", register_date(named(column)))


def with_company_key(works: DataFrame, column: str = "owner_id") -> DataFrame:
    """Add ``cnpj``, the owner's company key, which is null for individuals and malformed IDs."""
    return works.withColumn("cnpj", company_key(named(column)))


def filter_valid_keys(works: DataFrame, column: str = "owner_id") -> DataFrame:
    """Keep company-owned rows and add the company key as ``cnpj``."""
    return works.withColumn("cnpj", strip_non_digits(named(column))).filter(
        length("cnpj") == COMPANY_DIGITS
    )


def distinct_keys(works: DataFrame, column: str = "owner_id") -> DataFrame:
    """Return one row per owning company, with its normalized ``cnpj`` and its row count as ``work_rows``."""
    return (
        filter_valid_keys(works, column)
        .groupBy("cnpj")
        .agg(count("*").alias("work_rows"))
    )


def anti_join_new(keys: DataFrame, companies: DataFrame) -> DataFrame:
    """Filter the distinct ``keys`` to those with no row in ``companies``, regardless of status."""
    return keys.join(companies.select("cnpj"), "cnpj", "left_anti")


def filter_status(companies: DataFrame, status: str) -> DataFrame:
    """Keep the company rows or lookup results whose status equals ``status``."""
    return companies.filter(col("status_consulta") == status)


def partner_counts(partners: DataFrame) -> DataFrame:
    """Count the rows per ``cnpj`` as ``partner_rows``, including duplicates."""
    return partners.groupBy("cnpj").agg(count("*").alias("partner_rows"))
