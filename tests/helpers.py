"""Row comparison helpers for tests."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return repr(tuple(round(x, 3) if isinstance(x, float) else x for x in row))


def _same(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_equal(left: Iterable, right: Iterable) -> tuple[bool, str]:
    """Compare two row collections as multisets, floats within 1e-9."""
    a = sorted((_norm(tuple(r)) for r in left), key=_key)
    b = sorted((_norm(tuple(r)) for r in right), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    if all(_same(x, y) for x, y in zip(a, b)):
        return True, ""
    unmatched = [x for x in a if x not in set(b)][:3]
    if not unmatched:
        # Same rows, ordered differently by the rounded sort key: match greedily.
        rest = list(b)
        for x in a:
            hit = next((i for i, y in enumerate(rest) if _same(x, y)), None)
            if hit is None:
                return False, f"no match for {x}"
            rest.pop(hit)
        return True, ""
    return False, f"left-only rows: {unmatched}"
