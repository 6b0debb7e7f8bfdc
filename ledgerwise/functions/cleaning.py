"""Column expressions for the cleaning rules.

Every function takes and returns a ``Column`` made only of built-in Spark
expressions, so the rules stay inside whole-stage code generation and never
leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values the cleaning rules fall back to: the address written for a missing
# email, the rate applied when no usable exchange rate matches, and the
# currency that needs no conversion.
PLACEHOLDER_EMAIL = "unknown@domain.com"
FALLBACK_RATE = 1.0
BASE_CURRENCY = "USD"

# A signup date: four-digit year, month and day of one or two digits separated
# by '-', optionally followed by a space or 'T' and HH:MM:SS.
_SIGNUP_PATTERN = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}))?\z"

# An order day: the first ten characters read YYYY-MM-DD or YYYY/MM/DD.
_ORDER_DAY_PATTERN = r"\A[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}\z"

# An ISO day, as exchange rates are quoted.
_ISO_DAY_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Unicode white space as Python's str.isspace sees it: the Unicode White_Space
# property plus the four information separators U+001C to U+001F.
_UNICODE_BLANK_PATTERN = r"(?U)\A[\s\x1c-\x1f]*\z"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phone_digits(phone: Column | str) -> Column:
    """Keep every Unicode decimal digit of a phone, in order; NULL becomes ''."""
    return F.coalesce(F.regexp_replace(_col(phone).cast("string"), r"\P{Nd}", ""), F.lit(""))


def signup_timestamp(signup: Column | str) -> Column:
    """Parse a signup date leniently into a timestamp; anything else is NULL.

    Accepts a real calendar date written ``YYYY-M-D`` (one or two digit month
    and day) with an optional ``HH:MM:SS`` after a space or ``T``. Impossible
    days such as February 30 parse to NULL.
    """
    s = _col(signup).cast("string")
    matched = s.rlike(_SIGNUP_PATTERN)
    year = F.regexp_extract(s, _SIGNUP_PATTERN, 1)
    month = F.lpad(F.regexp_extract(s, _SIGNUP_PATTERN, 2), 2, "0")
    day = F.lpad(F.regexp_extract(s, _SIGNUP_PATTERN, 3), 2, "0")
    clock = F.regexp_extract(s, _SIGNUP_PATTERN, 4)
    clock = F.when(clock == "", F.lit("00:00:00")).otherwise(clock)
    text = F.concat_ws(" ", F.concat_ws("-", year, month, day), clock)
    return F.when(matched, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def signup_day(signup: Column | str) -> Column:
    """The parsed signup date as 'YYYY-MM-DD', time of day dropped; NULL if unparsed."""
    return F.date_format(signup_timestamp(signup), "yyyy-MM-dd")


def is_unicode_blank(c: Column | str) -> Column:
    """True for NULL, '' and text made only of Unicode white space (tab included)."""
    c = _col(c)
    return c.isNull() | c.rlike(_UNICODE_BLANK_PATTERN)


def is_space_blank(c: Column | str) -> Column:
    """True for NULL, '' and text made only of spaces (U+0020); a tab is not blank."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def filled_email(email: Column | str, placeholder: str = PLACEHOLDER_EMAIL) -> Column:
    """Replace a missing or blank email with the placeholder; keep every other value exactly."""
    email = _col(email)
    return F.when(is_unicode_blank(email), F.lit(placeholder)).otherwise(email)


def is_valid_amount(amount: Column | str) -> Column:
    """An amount that is present, not NaN and above zero.

    Spark orders NaN above every number, so ``NaN > 0`` is true and NaN must
    be tested for explicitly.
    """
    a = _col(amount)
    return F.coalesce(a.isNotNull() & ~F.isnan(a) & (a > 0), F.lit(False))


def is_missing_amount(amount: Column | str) -> Column:
    """An amount that is NULL or NaN."""
    a = _col(amount)
    return a.isNull() | F.isnan(a)


def order_day(order_date: Column | str) -> Column:
    """The order's calendar day as a DATE, or NULL.

    The day is the valid date in the first ten characters of the text when they
    read YYYY-MM-DD or YYYY/MM/DD; a time of day after them is ignored.
    """
    head = F.substring(_col(order_date).cast("string"), 1, 10)
    iso = F.translate(head, "/", "-")
    return F.when(head.rlike(_ORDER_DAY_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def iso_day(text: Column | str) -> Column:
    """A DATE from exact 'YYYY-MM-DD' text that names a real day, else NULL."""
    t = _col(text).cast("string")
    return F.when(t.rlike(_ISO_DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def round_cents(value: Column) -> Column:
    """Round to cents half to even: ``rint(value * 100) / 100`` in double precision."""
    return F.rint(value * F.lit(100.0)) / F.lit(100.0)


def usable_rate(rate: Column | str, fallback: float = FALLBACK_RATE) -> Column:
    """A matched rate, with NULL, NaN and no match all becoming the fallback."""
    r = _col(rate)
    return F.coalesce(F.nanvl(r, F.lit(None).cast("double")), F.lit(float(fallback)))


def cohort_of(signup_day_text: Column | str) -> Column:
    """Signup month 'YYYY-MM' from a cleaned 'YYYY-MM-DD' signup date; NULL stays NULL."""
    return F.substring(_col(signup_day_text), 1, 7)


def days_late(day: Column, ingested_at: Column | str) -> Column:
    """Whole 24-hour periods from the day's 00:00 UTC to ``ingested_at``, rounded down."""
    start = F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY)
    elapsed = F.unix_micros(_col(ingested_at)) - start
    return F.floor(elapsed / F.lit(_MICROS_PER_DAY)).cast("int")


# --- Reference SQL ---------------------------------------------------------------------
# The same rules written for DuckDB (RE2 regular expressions), used by the tests
# as an independent statement of what each Spark expression computes.

# Python's white space: Unicode separators plus the ASCII controls it treats as space.
_SQL_BLANK = r"^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]*$"
_SQL_SIGNUP = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_SQL_ORDER_DAY = r"^[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}$"
_SQL_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def phone_digits_sql(c: str) -> str:
    return f"coalesce(regexp_replace({c}, '\\P{{Nd}}', '', 'g'), '')"


def signup_timestamp_sql(c: str) -> str:
    spaced = f"replace({c}, 'T', ' ')"
    full = f"CASE WHEN strpos({spaced}, ' ') > 0 THEN {spaced} ELSE {c} || ' 00:00:00' END"
    return f"(CASE WHEN regexp_matches({c}, '{_SQL_SIGNUP}') THEN try_strptime({full}, '%Y-%m-%d %H:%M:%S') END)"


def signup_day_sql(c: str) -> str:
    return f"strftime({signup_timestamp_sql(c)}, '%Y-%m-%d')"


def filled_email_sql(c: str, placeholder: str = PLACEHOLDER_EMAIL) -> str:
    return f"(CASE WHEN {c} IS NULL OR regexp_matches({c}, '{_SQL_BLANK}') THEN '{placeholder}' ELSE {c} END)"


def valid_amount_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}) AND {c} > 0)"


def order_day_sql(c: str) -> str:
    head = f"substring({c}, 1, 10)"
    return (
        f"(CASE WHEN regexp_matches({head}, '{_SQL_ORDER_DAY}') "
        f"THEN CAST(try_strptime(replace({head}, '/', '-'), '%Y-%m-%d') AS DATE) END)"
    )


def iso_day_sql(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, '{_SQL_ISO_DAY}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END)"


def usable_rate_sql(c: str) -> str:
    return f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, CAST({FALLBACK_RATE} AS DOUBLE))"


def round_cents_sql(expr: str) -> str:
    return f"(round_even(({expr}) * CAST(100.0 AS DOUBLE), 0) / CAST(100.0 AS DOUBLE))"
