"""Scalar column functions shared by the models, questions and streams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"

# Names of the vendor ids the trip feeds use; any other id has no name.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown Vendor"}

# Trip length classes by seconds: below 300 short, below 1800 medium, below 3600 long.
TRIP_CATEGORY_BOUNDS = [(300, "short"), (1800, "medium"), (3600, "long")]

# Text layout of timestamps in messages and in trip ids.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"

_NULL_SENTINEL = "_null_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vendor_name(vendor_id) -> Column:
    """Vendor name for ids 1, 2 and 4; NULL for every other id."""
    vid = _col(vendor_id)
    expr = None
    for key, name in VENDOR_NAMES.items():
        expr = (F.when(vid == key, F.lit(name)) if expr is None
                else expr.when(vid == key, F.lit(name)))
    return expr


def yn_to_boolean(flag) -> Column:
    """``'Y'`` true, ``'N'`` false, anything else (other case, NULL) NULL."""
    c = _col(flag)
    return F.when(c == "Y", F.lit(True)).when(c == "N", F.lit(False))


def fill_default(c, value) -> Column:
    """NULL (and NaN for floating columns) replaced by ``value``."""
    col = _col(c)
    return F.when(col.isNull() | (col.cast("string") == "NaN"), F.lit(value)).otherwise(col)


def duration_minutes(start, end) -> Column:
    """Whole minutes between two timestamps, counted on minute boundaries.

    Both ends are truncated to the minute first, so 10:00:50 -> 10:01:10 is 1.
    Negative when ``end`` precedes ``start``; NULL if either is NULL.
    """
    return F.timestamp_diff("MINUTE", F.date_trunc("minute", _col(start)),
                            F.date_trunc("minute", _col(end)))


def duration_hours(start, end) -> Column:
    """Fractional hours between two timestamps, from whole epoch seconds."""
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / F.lit(3600.0)


def month_start(ts) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def file_month(filename) -> Column:
    """First day of the ``yyyy-MM`` month named in a monthly file name, as a date."""
    ym = F.regexp_extract(_col(filename), r"(\d{4}-\d{2})", 1)
    return F.when(ym != "", F.to_date(F.concat(ym, F.lit("-01"))))


def timestamp_text(ts) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text (fraction dropped)."""
    return F.date_format(_col(ts), TIMESTAMP_TEXT)


def to_epoch_millis(ts) -> Column:
    """Wall time read as UTC, in whole epoch milliseconds."""
    return F.unix_millis(_col(ts).cast("timestamp"))


def from_epoch_millis(ms) -> Column:
    return F.timestamp_millis(_col(ms))


def to_money(x) -> Column:
    """Exact decimal money value of a number."""
    return _col(x).cast(MONEY)


def round_money(x) -> Column:
    """Exact decimal, then rounded to cents."""
    return F.round(_col(x).cast(MONEY), 2).cast("decimal(38,2)")


def ratio(num, den, scale: float = 1.0) -> Column:
    """Floating ratio, NULL on a zero denominator."""
    return F.try_divide(_col(num).cast("double") * F.lit(float(scale)), _col(den).cast("double"))


def format_measure(x, kind: str) -> Column:
    """Display text: ``dollars`` to 2 places with a ``$``; ``percent`` of a 0-1 share to 1 place."""
    if kind == "dollars":
        return F.format_string("$%.2f", _col(x))
    if kind == "percent":
        return F.format_string("%.1f%%", _col(x) * F.lit(100.0))
    raise ValueError(f"unknown measure kind {kind!r}")


def trip_category(seconds) -> Column:
    """Length class of a trip in seconds; ``unknown`` when NULL."""
    s = _col(seconds)
    expr = F.when(s.isNull(), F.lit("unknown"))
    for bound, label in TRIP_CATEGORY_BOUNDS:
        expr = expr.when(s < bound, F.lit(label))
    return expr.otherwise(F.lit("very long"))


def surrogate_key(*cols) -> Column:
    """Stable string id hashed from the given columns.

    Each part is rendered as text (timestamps in one fixed layout), NULL becomes a
    sentinel so that NULL parts still separate groups, and the parts are joined by
    ``-`` before MD5.
    """
    parts = []
    for c in cols:
        col = _col(c)
        parts.append(F.coalesce(col.cast("string"), F.lit(_NULL_SENTINEL)))
    return F.md5(F.concat_ws("-", *parts))

