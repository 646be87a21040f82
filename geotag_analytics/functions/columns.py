"""Scalar column expressions for report cleaning and display."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# The three one-hot status flag columns, in the order they are decoded, and the
# label each one stands for (in progress, waiting for intake, done).  When more
# than one flag is set the last one in this order wins.
STATE_FLAGS = ("state_in_progress", "state_waiting", "state_done")
STATE_LABELS = ("กำลังดำเนินการ", "รอรับเรื่อง", "เสร็จสิ้น")

# Accepted report-time text: a date, optionally a space or 'T' and HH:mm[:ss[.f{1,9}]],
# then an optional zone 'Z' or +HH:MM / -HH:MM.
_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?"
    r"(?:Z|[+-]\d{2}:\d{2})?$"
)
_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space (tabs and line breaks included) from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_instant(c: Column | str) -> Column:
    """Parse mixed ISO-like report-time text into an instant; anything else is null.

    The text must match the accepted shape exactly; it is then read with Spark's
    strict datetime parser, so impossible dates such as 2022-02-31 are null.
    Fractions beyond microseconds are dropped.  Text without a zone is read in
    the session time zone, which jobs pin to UTC.
    """
    s = strip_space(c)
    parsed = F.coalesce(
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd[ HH:mm[:ss[.SSSSSSSSS]]][XXX]")),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd['T'HH:mm[:ss[.SSSSSSSSS]]][XXX]")),
    )
    return F.when(s.rlike(_INSTANT_PATTERN), parsed)


def parse_decimal(c: Column | str) -> Column:
    """Read trimmed text as a decimal number (sign, fraction, exponent); else null.

    A number too large for a double (such as 1e999) is null, not infinity.
    """
    s = strip_space(_col(c).cast("string"))
    value = s.try_cast("double")
    return F.when(s.rlike(_NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_reopen_count(c: Column | str) -> Column:
    """Reopen count: the decimal number truncated toward zero, else 0; never null."""
    return F.coalesce(parse_decimal(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Year, month, day, 'yyyy-MM' label and date of an instant (session time zone, UTC in jobs)."""
    t = _col(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "year_month": F.date_format(t, "yyyy-MM"),
        "date": F.to_date(t),
    }


def parse_tags(c: Column | str) -> Column:
    """Split brace-delimited tag text into an ordered list; never null.

    Null or '{}' gives []; otherwise every leading and trailing brace is removed,
    an empty rest gives [], and the rest is split on commas with each piece
    stripped of white space.  Order, duplicates and empty pieces are kept.
    """
    raw = _col(c)
    body = F.btrim(raw, F.lit("{}"))
    # White space next to a comma or at either end is exactly what stripping each
    # piece removes, so one regex split does both without a lambda.
    pieces = F.split(strip_space(body), r"(?U)\s*,\s*", -1)
    empty = F.array().cast("array<string>")
    return F.when(raw.isNull() | (raw == "{}") | (body == ""), empty).otherwise(pieces)


def primary_tag(tags: Column | str) -> Column:
    """First listed tag, or 'Unknown' for an empty list."""
    return F.coalesce(F.get(_col(tags), 0), F.lit(UNKNOWN))


def decode_state(
    flags: Sequence[Column | str | None] = STATE_FLAGS,
    labels: Sequence[str] = STATE_LABELS,
) -> Column:
    """Label of the last flag equal to 1.0; 'Unknown' when none is set.

    A ``None`` entry in ``flags`` stands for an absent column and never matches.
    """
    out: Column = F.lit(UNKNOWN)
    for flag, label in zip(flags, labels):
        if flag is None:
            continue
        out = F.when(F.coalesce(_col(flag) == 1.0, F.lit(False)), F.lit(label)).otherwise(out)
    return out


def grid_cell(coord: Column | str, grid: float) -> Column:
    """Index of the nearest grid point: round-half-even of coord / grid, as a long."""
    return F.rint(_col(coord) / F.lit(grid)).cast("bigint")


def row_hash(record_id: Column | str, seed: int = 42) -> Column:
    """Seeded hash h in [0, 2^32): the first 8 hex digits of md5('<seed>:<record_id>')."""
    text = F.concat(F.lit(f"{seed}:"), _col(record_id).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
