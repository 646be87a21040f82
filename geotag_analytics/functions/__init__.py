"""Column expressions built from Spark's own functions (no Python UDFs).

Each function takes and returns ``Column`` objects, so it runs inside
whole-stage code generation wherever it is used.
"""

from geotag_analytics.functions.columns import (
    STATE_FLAGS,
    STATE_LABELS,
    UNKNOWN,
    calendar_parts,
    decode_state,
    grid_cell,
    parse_decimal,
    parse_instant,
    parse_reopen_count,
    parse_tags,
    primary_tag,
    row_hash,
    strip_space,
)

__all__ = [
    "STATE_FLAGS",
    "STATE_LABELS",
    "UNKNOWN",
    "calendar_parts",
    "decode_state",
    "grid_cell",
    "parse_decimal",
    "parse_instant",
    "parse_reopen_count",
    "parse_tags",
    "primary_tag",
    "row_hash",
    "strip_space",
]
