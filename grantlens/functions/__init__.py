"""Reusable column expressions."""

from grantlens.functions.columns import (
    clean_company_name,
    company_type,
    entity_id,
    is_government,
    is_university,
    key,
    person_name,
    standardize_country,
    strict_date,
    strip_space,
    text,
    year_window,
)

__all__ = [
    "clean_company_name",
    "company_type",
    "entity_id",
    "is_government",
    "is_university",
    "key",
    "person_name",
    "standardize_country",
    "strict_date",
    "strip_space",
    "text",
    "year_window",
]
