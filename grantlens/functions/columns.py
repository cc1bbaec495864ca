"""Column expressions shared by the cleaning and analytics jobs.

Every function here takes and returns a ``Column`` built from Spark's own
SQL functions, so the work stays inside whole-stage code generation and no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by ``key``: ASCII white space and double quotes.
_KEY_EDGES = r'^[\s"]+|[\s"]+$'
# Leading and trailing white space (Spark's ``trim`` only removes spaces).
_SPACE_EDGES = r"^\s+|\s+$"

# Legal-form words removed from company names, in any case, as whole words
# (ltd, inc, corp and llc may carry one trailing dot).
COMPANY_SUFFIX_PATTERN = r"(?iU)\b(ltd\.?|inc\.?|corp\.?|corporation|llc\.?|limited)\b"

# Spellings of the United States folded to ``US`` after upper-casing.
US_ALIASES = ("U.S.", "USA", "UNITED STATES")

# Name patterns that type a company (case-insensitive substrings).
UNIVERSITY_PATTERN = "(?i)univ|college|institute"
GOVERNMENT_PATTERN = "(?i)gov|national|department"

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(_col(c), _SPACE_EDGES, "")


def key(c: Column | str) -> Column:
    """Identifier form of a raw value: surrounding white space and quotes removed.

    NULL stays NULL; a value made only of quotes and blanks becomes ''.
    """
    return F.regexp_replace(_col(c), _KEY_EDGES, "")


def text(c: Column | str) -> Column:
    """Text form of a raw value.

    Trims white space, then peels matched outer double quotes one pair at a
    time while the value both starts and ends with a quote, then trims again.
    Inner quotes and line breaks stay. An empty result is NULL.
    """
    s = strip_space(c)
    n = F.length(s)
    lead = F.length(F.regexp_extract(s, r'^"*', 0))
    trail = F.length(F.regexp_extract(s, r'"*$', 0))
    peel = F.least(lead, trail)
    inner = F.when(lead == n, F.lit("")).otherwise(s.substr(peel + 1, n - 2 * peel))
    out = strip_space(inner)
    return F.when(out == "", F.lit(None).cast("string")).otherwise(out)


def strict_date(c: Column | str) -> Column:
    """Parse a value written exactly ``yyyy-MM-dd`` that names a real day; else NULL."""
    s = key(c)
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def year_window(date_col: Column | str, year_start: int, year_end: int) -> Column:
    """Inclusive year range written as a date range so Parquet can prune it."""
    d = _col(date_col)
    return (d >= F.lit(f"{year_start:04d}-01-01").cast("date")) & (
        d <= F.lit(f"{year_end:04d}-12-31").cast("date")
    )


def entity_id(c: Column | str, sentinel: str) -> Column:
    """``key`` of an id, with NULL or empty replaced by a sentinel id."""
    k = key(c)
    return F.when(k.isNull() | (k == ""), F.lit(sentinel)).otherwise(k)


def person_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL parts omitted; '' when both NULL."""
    return strip_space(F.concat_ws(" ", text(first), text(last)))


def standardize_country(c: Column | str) -> Column:
    """Trimmed, upper-cased country with US spellings folded; NULL or empty is 'Unknown'."""
    up = F.upper(strip_space(_col(c)))
    return (
        F.when(up.isNull() | (up == ""), F.lit("Unknown"))
        .when(up.isin(*US_ALIASES), F.lit("US"))
        .otherwise(up)
    )


def clean_company_name(c: Column | str) -> Column:
    """Remove legal-form words, collapse white space; blank gives 'Unknown Company'.

    The closing word boundary means a dot that ends the value stays, so
    'Acme, Inc.' becomes 'Acme, .'.
    """
    removed = F.regexp_replace(_col(c), COMPANY_SUFFIX_PATTERN, "")
    collapsed = strip_space(F.regexp_replace(removed, r"\s+", " "))
    return F.when(collapsed.isNull() | (collapsed == ""), F.lit("Unknown Company")).otherwise(
        collapsed
    )


def company_type(name: Column | str) -> Column:
    """University, else Government, else Corporate, by case-insensitive name patterns."""
    n = _col(name)
    return (
        F.when(n.rlike(UNIVERSITY_PATTERN), F.lit("University"))
        .when(n.rlike(GOVERNMENT_PATTERN), F.lit("Government"))
        .otherwise(F.lit("Corporate"))
    )


def is_university(name: Column | str) -> Column:
    return F.coalesce(_col(name).rlike(UNIVERSITY_PATTERN), F.lit(False))


def is_government(name: Column | str) -> Column:
    return F.coalesce(_col(name).rlike(GOVERNMENT_PATTERN), F.lit(False))
