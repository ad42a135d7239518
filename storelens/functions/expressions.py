"""Column expressions: path keys, blanks, counts, local time and exact rates.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen; none of it needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.session import DEFAULT_TZ

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def path_key(col) -> Column:
    """Join key of a landing path: '/' stays '/', else every trailing '/' goes, then lower case.

    '//' becomes '' and '/a//' becomes '/a'; query strings are kept.
    """
    c = _c(col)
    return F.when(c == F.lit("/"), F.lit("/")).otherwise(F.lower(F.rtrim(c, F.lit("/"))))


def product_path(handle) -> Column:
    """Landing path of a product handle."""
    return F.concat(F.lit("/products/"), _c(handle))


def blank_to(col, default=None) -> Column:
    """NULL or '' becomes ``default`` (NULL when not given); whitespace is kept."""
    c = _c(col)
    cleaned = F.nullif(c, F.lit(""))
    return cleaned if default is None else F.coalesce(cleaned, F.lit(default))


def is_plain_count(col) -> Column:
    """True when text is NULL, '' or an unsigned whole number in plain digits that fits a long."""
    c = _c(col)
    return c.isNull() | (c == F.lit("")) | (c.rlike(r"\A[0-9]+\z") & c.try_cast("long").isNotNull())


def count_from_text(col) -> Column:
    """A well-formed count text as a long; blank is 0."""
    c = _c(col)
    return F.coalesce(F.nullif(c, F.lit("")).try_cast("long"), F.lit(0).cast("long"))


def is_plain_hour(col) -> Column:
    """True when text is a whole hour 0..23 written in plain digits."""
    c = _c(col)
    return c.isNotNull() & c.rlike(r"\A0*(?:1?[0-9]|2[0-3])\z")


def local_micros(ts, tz: str = DEFAULT_TZ) -> Column:
    """Microseconds since the epoch of the local wall-clock time of an instant in ``tz``.

    ``from_utc_timestamp`` shifts the instant by the zone offset at that instant,
    independent of the session time zone, so the results below do not depend on it.
    """
    return F.unix_micros(F.from_utc_timestamp(_c(ts), tz))


def local_date(ts, tz: str = DEFAULT_TZ) -> Column:
    """Local calendar day of an instant in ``tz``."""
    m = local_micros(ts, tz)
    return F.date_from_unix_date(F.floor(m / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_hour(ts, tz: str = DEFAULT_TZ) -> Column:
    """Local hour (0..23) of an instant in ``tz``."""
    m = local_micros(ts, tz)
    return F.floor(F.pmod(m, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int")


def rate(num, den, scale: int = 1) -> Column:
    """``scale * num / den`` as an exact decimal rounded half-up to 4 places; 0 when den is 0.

    Both sides are whole counts, so the quotient is taken in decimal(20, 0)
    arithmetic (18 fraction digits) and rounded once to 4 places.
    """
    n = (_c(num).cast("long") * F.lit(scale)).cast("decimal(20,0)")
    d = _c(den).cast("decimal(20,0)")
    q = F.round(n / d, 4)
    return F.when(_c(den) > 0, q).otherwise(F.lit(0)).cast("decimal(18,4)")


def units(qty) -> Column:
    """Units of an order line: the quantity, with NULL or negative as 0."""
    return F.greatest(F.coalesce(_c(qty), F.lit(0)), F.lit(0)).cast("long")


def net_amount(price, qty, discount) -> Column:
    """Line amount: (price or 0) * units - (discount or 0), exact decimal."""
    p = F.coalesce(_c(price), F.lit(0).cast("decimal(12,2)"))
    d = F.coalesce(_c(discount), F.lit(0).cast("decimal(12,2)"))
    return p * units(qty).cast("decimal(20,0)") - d


def format_local(ts, tz: str = DEFAULT_TZ) -> Column:
    """ISO-8601 local time with the zone offset, e.g. '2026-03-02T10:15:00+05:30'.

    Built from whole-number arithmetic on the local wall time, so the text does
    not depend on the session time zone; the offset follows daylight saving.
    """
    m = local_micros(ts, tz)
    secs = F.floor(F.pmod(m, F.lit(_MICROS_PER_DAY)) / F.lit(1_000_000)).cast("long")
    offset_min = ((m - F.unix_micros(_c(ts))) / F.lit(60_000_000)).cast("long")
    a = F.abs(offset_min)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        local_date(ts, tz).cast("string"), F.lit("T"),
        two(F.floor(secs / 3600)), F.lit(":"), two(F.floor(F.pmod(secs, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(secs, F.lit(60))),
        F.when(offset_min < 0, F.lit("-")).otherwise(F.lit("+")), two(F.floor(a / 60)), F.lit(":"),
        two(F.pmod(a, F.lit(60))),
    )


def parse_day(col) -> Column:
    """The text before any 'T' as a date when it is a real 'YYYY-MM-DD' calendar day, else NULL."""
    head = F.substring_index(_c(col), "T", 1)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def audit_stamp(as_of=None) -> Column:
    """The audit time written into created_at / updated_at / last_synced_at columns."""
    return F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
