"""Scalar column functions: lenient number parsing, labels and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text: optional spaces, a sign, digits, an optional fraction that is
# dropped, optional spaces.  Only spaces count as padding, and ``\z`` (not
# ``$``) keeps a trailing newline from passing as padding.
_LENIENT_INT = r"^ *([+-]?[0-9]+)(?:[.][0-9]*)? *\z"

# Wall-clock text ``yyyy-MM-dd HH:mm:ss`` or with ``T`` in place of the space,
# with an optional fraction of a second and surrounding spaces.
_WALLCLOCK_TEXT = (
    r"^ *([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?) *\z"
)

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the range
# a timestamp can hold; other epochs give NULL.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

_UNIX_EPOCH = "1970-01-01 00:00:00"

# Status classes: inclusive code range and label.  Any other code, NULL
# included, is labelled OTHER_STATUS_CLASS.
STATUS_CLASSES = (
    (200, 299, "Exitoso"),
    (300, 399, "Redireccion"),
    (400, 499, "Error cliente"),
    (500, 599, "Error servidor"),
)
OTHER_STATUS_CLASS = "Otro"

# Resource types, tried in this order as ".<type>" anywhere in the URL,
# case-sensitive; a URL with none of them is OTHER_RESOURCE_TYPE.
RESOURCE_TYPES = ("gif", "jpg", "jpeg", "html", "htm", "txt", "mpg", "zip")
OTHER_RESOURCE_TYPE = "otro"

# Weekday names for day numbers 1 (Sunday) to 7 (Saturday), without accents.
WEEKDAY_NAMES = ("Domingo", "Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado")

# Lowest status code that counts as an error; there is no upper bound.
ERROR_STATUS = 400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(text: Column | str, data_type: str = "bigint") -> Column:
    """Integer part of number text, or NULL.

    ``" 200 "`` and ``"+304"`` give 200 and 304, ``"12.7"`` gives 12, and
    text such as ``"-"``, ``"2OO"``, ``".5"`` or ``"1e3"`` gives NULL, as does
    a value outside ``data_type``.  Never raises, whatever the ANSI setting.
    """
    digits = F.regexp_extract(_col(text), _LENIENT_INT, 1)
    return digits.try_cast(data_type)


def epoch_to_wallclock(seconds: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock ``timestamp_ntz`` in zone ``tz`` of epoch seconds.

    The offset is the one the zone's rules give at that instant, daylight
    saving included, and the result does not depend on the session time
    zone.  Epochs outside years 1 to 9999 give NULL.
    """
    secs = _col(seconds)
    utc = F.timestamp_add("SECOND", secs, F.lit(_UNIX_EPOCH).cast("timestamp_ntz"))
    local = utc if tz.upper() in ("UTC", "Z", "GMT", "+00:00") else F.convert_timezone(
        F.lit("UTC"), F.lit(tz), utc
    )
    return F.when(secs.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), local)


def wallclock_from_text(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text (or with ``T``) as ``timestamp_ntz``.

    An optional fraction of a second is kept and surrounding spaces are
    ignored.  Other text, and impossible dates, give NULL.
    """
    c = _col(text)
    day = F.regexp_extract(c, _WALLCLOCK_TEXT, 1)
    clock = F.regexp_extract(c, _WALLCLOCK_TEXT, 2)
    return F.when(day != "", F.concat_ws(" ", day, clock).try_cast("timestamp_ntz"))


def status_class(code: Column | str) -> Column:
    """Label of an HTTP status code's class; ``Otro`` for anything else."""
    c = _col(code)
    expr = None
    for lo, hi, label in STATUS_CLASSES:
        cond = c.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_STATUS_CLASS)


def is_error(code: Column | str) -> Column:
    """True for status 400 and above, with no upper bound; NULL for NULL."""
    return _col(code) >= ERROR_STATUS


def is_success(code: Column | str) -> Column:
    """True for status 200 to 299 inclusive."""
    return _col(code).between(200, 299)


def resource_type(url: Column | str) -> Column:
    """First resource type whose ``.<type>`` occurs anywhere in the URL."""
    c = _col(url)
    expr = None
    for ext in RESOURCE_TYPES:
        cond = c.contains("." + ext)
        expr = F.when(cond, ext) if expr is None else expr.when(cond, ext)
    return expr.otherwise(OTHER_RESOURCE_TYPE)


def hour_of_day(ts: Column | str) -> Column:
    """Integer hour 0-23 of a timestamp."""
    return F.hour(_col(ts))


def weekday_number(ts: Column | str) -> Column:
    """Day of the week, 1 for Sunday to 7 for Saturday."""
    return F.dayofweek(_col(ts))


def weekday_name(day: Column | str) -> Column:
    """Name of weekday number 1-7; NULL stays NULL."""
    return F.get(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _col(day) - 1)


def hour_label(ts: Column | str) -> Column:
    """Zero-padded two-digit hour text, ``00`` to ``23``, of a timestamp."""
    return F.lpad(F.hour(_col(ts)).cast("string"), 2, "0")


def percent(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half-up; NULL when ``whole`` is 0."""
    return F.round(F.try_divide(_col(part) * F.lit(100.0), _col(whole)), scale)


def floor_ratio(total: Column | str, n: Column | str) -> Column:
    """``total / n`` rounded down to an integer; NULL when ``n`` is 0 or NULL."""
    t = _col(total)
    d = F.nullif(_col(n), F.lit(0))
    # Exact integer arithmetic: subtracting the non-negative remainder makes
    # the division exact, so it rounds down for negative totals too.
    return F.call_function("div", t - F.pmod(t, d), d)
