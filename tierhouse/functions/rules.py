"""Cleansing rules as ``Column`` expressions.

Every rule is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python on the executors.  ``norm(c)`` strips
leading and trailing U+0020 spaces (Spark's ``trim``; tabs and non-breaking
spaces stay) and upper-cases.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"

# Code tables of the source systems: normalised code -> business label.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country codes the ERP writes (matched case-sensitively after trimming).
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Strip outer U+0020 spaces and upper-case."""
    return F.upper(F.trim(_col(c)))


def decode(c: Column | str, codes: dict[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Map ``norm(c)`` through a code table; anything else (NULL too) gives
    ``default``."""
    key = norm(c)
    out = None
    for code, label in codes.items():
        out = F.when(key == code, label) if out is None else out.when(key == code, label)
    return out.otherwise(default)


def trim_names(c: Column | str) -> Column:
    """Strip outer U+0020 spaces from a name; NULL stays NULL."""
    return F.trim(_col(c))


def decode_marital_status(c: Column | str) -> Column:
    return decode(c, MARITAL_STATUS_CODES)


def decode_gender_crm(c: Column | str) -> Column:
    """CRM gender: single-letter codes only, so the word 'Female' gives n/a."""
    return decode(c, CRM_GENDER_CODES)


def decode_product_line(c: Column | str) -> Column:
    return decode(c, PRODUCT_LINE_CODES)


def decode_gender_erp(c: Column | str) -> Column:
    """ERP gender: letters and full words are both recognised."""
    return decode(c, ERP_GENDER_CODES)


def normalize_country(c: Column | str) -> Column:
    """Trimmed, case-sensitive country codes become names; NULL or blank is
    n/a; any other value passes through trimmed."""
    c = _col(c)
    t = F.trim(c)
    out = F.when(c.isNull() | (t == ""), NOT_AVAILABLE)
    for code, name in COUNTRY_CODES.items():
        out = out.when(t == code, name)
    return out.otherwise(t)


def extract_category_id(raw_key: Column | str) -> Column:
    """Characters 1-5 of the raw product key, with '-' as '_'."""
    return F.replace(F.substring(_col(raw_key), 1, 5), F.lit("-"), F.lit("_"))


def extract_product_number(raw_key: Column | str) -> Column:
    """The raw product key from character 7 on ('' when shorter)."""
    return F.substr(_col(raw_key), F.lit(7))


def strip_id_prefix(c: Column | str, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix`` (case-sensitive, no trimming)."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def remove_id_hyphens(c: Column | str) -> Column:
    return F.replace(_col(c), F.lit("-"), F.lit(""))


def default_cost(c: Column | str) -> Column:
    """NULL cost becomes 0; negative costs stay."""
    return F.coalesce(_col(c), F.lit(0))


def parse_int_date(c: Column | str) -> Column:
    """A ``yyyymmdd`` integer as a date.  NULL, 0, or a decimal text (sign
    included) that is not 8 characters long gives NULL; an 8-character value
    that is no real date fails the query (ANSI ``make_date``).

    The date is assembled arithmetically (no text formatting or parsing per
    row); an 8-character decimal text is exactly a value in
    [10000000, 99999999] or [-9999999, -1000000]."""
    c = _col(c)
    eight_chars = c.between(10_000_000, 99_999_999) | c.between(-9_999_999, -1_000_000)
    year = F.call_function("div", c, F.lit(10_000)).cast("int")
    month = F.pmod(F.call_function("div", c, F.lit(100)), F.lit(100)).cast("int")
    day = F.pmod(c, F.lit(100)).cast("int")
    # a negative value has no valid month: force the error the parse gives
    month = F.when(c > 0, month).otherwise(F.lit(13))
    return F.when(c.isNull() | ~eight_chars, F.lit(None).cast("date")).otherwise(F.make_date(year, month, day))


def null_future_dates(c: Column | str, as_of: _dt.date | Column | None = None) -> Column:
    """A date after ``as_of`` (default: today) becomes NULL; ``as_of`` stays."""
    c = _col(c)
    limit = F.current_date() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    return F.when(c <= limit, c)


def timestamp_to_date(c: Column | str) -> Column:
    return _col(c).cast("date")


def repair_sales_amount(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """With ``e = qty * |price|``: ``e`` when sales is NULL, at most 0, or
    differs from a non-NULL ``e``; otherwise the raw sales.  Overflow fails."""
    sales, qty, price = _col(sales), _col(qty), _col(price)
    expected = qty * F.abs(price)
    return F.when(sales.isNull() | (sales <= 0) | (sales != expected), expected).otherwise(sales)


def repair_price(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """A NULL or non-positive price becomes the raw sales divided by quantity,
    truncated toward zero (NULL when quantity is 0 or either is NULL)."""
    sales, qty, price = _col(sales), _col(qty), _col(price)
    derived = F.call_function("div", sales, F.nullif(qty, F.lit(0))).cast("int")
    return F.when(price.isNull() | (price <= 0), derived).otherwise(price)


def resolve_gender(crm: Column | str, erp: Column | str) -> Column:
    """CRM gender unless it is n/a or NULL; then the ERP gender; then n/a."""
    crm, erp = _col(crm), _col(erp)
    return F.when(crm != NOT_AVAILABLE, crm).otherwise(F.coalesce(erp, F.lit(NOT_AVAILABLE)))
