"""Column expressions that clean text and decode the source systems' codes.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
``F.trim`` removes only U+0020 spaces, which is the trimming the load uses:
tabs and no-break spaces survive it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Raw code -> clean value for each coded column, matched after upper-casing
# and trimming spaces.
MARITAL_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_CODES = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
# Country codes, matched case-sensitively after trimming.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only."""
    return F.trim(_col(c))


def standardize_codes(c: Column | str, mapping: Mapping[str, str],
                      default: str | None = NOT_AVAILABLE, fold_case: bool = True,
                      keep_unmatched: bool = False) -> Column:
    """Map a trimmed (and optionally upper-cased) code through ``mapping``.

    Unmatched values, NULL included, become ``default``; with
    ``keep_unmatched`` a non-empty unmatched value is kept as trimmed.
    """
    key = trim_spaces(c)
    if fold_case:
        key = F.upper(key)
    expr = None
    for raw, clean in mapping.items():
        expr = (F.when(key == F.lit(raw), F.lit(clean)) if expr is None
                else expr.when(key == F.lit(raw), F.lit(clean)))
    if keep_unmatched:
        fallback = F.when(key.isNull() | (key == F.lit("")), F.lit(default)).otherwise(key)
    else:
        fallback = F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def decode_marital(c: Column | str) -> Column:
    return standardize_codes(c, MARITAL_CODES)


def decode_crm_gender(c: Column | str) -> Column:
    return standardize_codes(c, CRM_GENDER_CODES)


def decode_product_line(c: Column | str) -> Column:
    return standardize_codes(c, PRODUCT_LINE_CODES)


def decode_erp_gender(c: Column | str) -> Column:
    return standardize_codes(c, ERP_GENDER_CODES)


def normalize_country(c: Column | str) -> Column:
    """Trim, then map the country codes case-sensitively; blank or NULL is n/a."""
    return standardize_codes(c, COUNTRY_CODES, fold_case=False, keep_unmatched=True)


def category_id(product_key: Column | str) -> Column:
    """Category code: the first five characters with '-' turned into '_'."""
    return F.translate(F.substring(_col(product_key), 1, 5), "-", "_")


def product_number(product_key: Column | str) -> Column:
    """Product number: the key from its seventh character on ('' if shorter)."""
    return F.substr(_col(product_key), F.lit(7))


def strip_key_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading, case-sensitive ``prefix``."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def strip_key_separators(c: Column | str, separator: str = "-") -> Column:
    """Remove every occurrence of ``separator``."""
    return F.replace(_col(c), F.lit(separator), F.lit(""))


def prefer_source(primary: Column | str, fallback: Column | str,
                  missing: str = NOT_AVAILABLE) -> Column:
    """The primary value unless it is missing; then the fallback, then ``missing``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(missing)), _col(fallback), F.lit(missing))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, a space, last name; NULL parts are skipped but the space stays."""
    return F.concat_ws("", _col(first), F.lit(" "), _col(last))
