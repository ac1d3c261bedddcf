"""Column expressions for parsing the dirty text of clinical exports.

Every function here returns a ``Column`` built only from Spark built-ins,
so the expressions stay inside whole-stage code generation and never
leave the JVM. They are written to be safe with ANSI mode on: bad input
becomes NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from the ends of text: ASCII white space, the
# next-line and no-break spaces, and the Unicode space separators.
WHITE_SPACE_CLASS = (
    r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A plain decimal number: optional sign, digits with an optional
# fraction (or a bare fraction such as ".25"), and an optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted date and time layouts, tried in this order.
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
ISO_DATE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

# Significance labels kept by the variant filter, after title-casing.
PATHOGENIC_LABELS = ("Pathogenic", "Likely Pathogenic")

# Year that ages are measured against.
REFERENCE_YEAR = 2026


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove outer white space, including tabs and no-break spaces."""
    pattern = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
    return F.regexp_replace(_col(c).cast("string"), pattern, "")


def normalize_label(c: Column | str) -> Column:
    """Lower-case text with outer white space removed."""
    return F.lower(strip_ws(c))


def to_number(c: Column | str) -> Column:
    """Read text as a plain decimal; anything else becomes NULL.

    ``NaN``, infinities, ``5d`` (Java suffix syntax), ``45%``, ``<0.1``,
    empty and blank text all give NULL, so a NULL never compares true.
    Numeric input is passed through as a double.
    """
    s = strip_ws(c)
    parsed = s.try_cast("double")
    return F.when(s.rlike(PLAIN_DECIMAL) & ~F.isnan(parsed) & (F.abs(parsed) < F.lit(float("inf"))), parsed)


def _int_group(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx).try_cast("int")


def _date_from(s: Column, pattern: str, y: int, m: int, d: int) -> Column:
    return F.when(
        s.rlike(pattern),
        F.try_make_timestamp_ntz(
            _int_group(s, pattern, y),
            _int_group(s, pattern, m),
            _int_group(s, pattern, d),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        ),
    )


def parse_timestamp(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy``.

    Returns a ``timestamp_ntz``; impossible dates such as ``2023-02-30``
    and any other text give NULL. No time zone is applied.
    """
    s = _col(c).cast("string")
    hh = _int_group(s, ISO_DATE_TIME, 4)
    mi = _int_group(s, ISO_DATE_TIME, 5)
    ss = _int_group(s, ISO_DATE_TIME, 6)
    with_time = F.when(
        s.rlike(ISO_DATE_TIME) & (ss <= 59),
        F.try_make_timestamp_ntz(
            _int_group(s, ISO_DATE_TIME, 1),
            _int_group(s, ISO_DATE_TIME, 2),
            _int_group(s, ISO_DATE_TIME, 3),
            hh,
            mi,
            ss,
        ),
    )
    return F.coalesce(_date_from(s, ISO_DATE, 1, 2, 3), with_time, _date_from(s, US_DATE, 3, 1, 2))


def parse_event_date(c: Column | str) -> Column:
    """Parse a calendar date given as ``yyyy-MM-dd`` or ``M/d/yyyy``."""
    s = _col(c).cast("string")
    return F.coalesce(_date_from(s, ISO_DATE, 1, 2, 3), _date_from(s, US_DATE, 3, 1, 2)).cast("date")


def parse_birth_date(c: Column | str) -> Column:
    """Birth dates use the same two calendar layouts as events."""
    return parse_event_date(c)


def age_years(c: Column | str, reference_year: int = REFERENCE_YEAR) -> Column:
    """Reference year minus the birth year; month and day are ignored."""
    return (F.lit(reference_year) - F.year(parse_birth_date(c))).cast("int")


def title_case(c: Column | str) -> Column:
    """Strip, then capitalise each run of letters and lower-case the rest.

    ``likely_pathogenic`` gives ``Likely_Pathogenic`` and ``VUS`` gives
    ``Vus``: every letter that follows a non-letter starts a new word.
    """
    runs = F.regexp_extract_all(strip_ws(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    recased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    return F.when(_col(c).isNotNull(), F.array_join(recased, ""))


def is_pathogenic_label(c: Column | str, labels: tuple[str, ...] = PATHOGENIC_LABELS) -> Column:
    """True when the significance, title-cased, is one of ``labels``."""
    return F.coalesce(title_case(c).isin(list(labels)), F.lit(False))


def format_double(c: Column | str) -> Column:
    """Print a double the way the anomaly reasons show values (``15.0``, ``1.0E7``)."""
    return _col(c).cast("double").cast("string")
