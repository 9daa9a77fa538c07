"""Order-insensitive comparison of result rows, tolerant of float rounding."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

REL_TOL = 1e-9
ABS_TOL = 1e-12


def _norm(value, floats: list):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("n", str(value.normalize()) if value != value.to_integral() else str(int(value)))
    if isinstance(value, float):
        floats.append(value)
        return ("f",)
    if isinstance(value, int):
        return ("n", str(value))
    if isinstance(value, (list, tuple)) or hasattr(value, "asDict"):
        return tuple(_norm(v, floats) for v in value)
    return value


def _split(rows):
    groups = defaultdict(list)
    for row in rows:
        floats: list = []
        key = tuple(_norm(v, floats) for v in row)
        groups[key].append(tuple(floats))
    return groups


def _close(a: tuple, b: tuple) -> bool:
    return all((math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=REL_TOL, abs_tol=ABS_TOL)
               for x, y in zip(a, b))


def assert_same_rows(actual, expected, label: str = "") -> None:
    """Equal as multisets; float columns may differ by a relative 1e-9."""
    a, e = _split(actual), _split(expected)
    problems = []
    for key in set(a) | set(e):
        fa, fe = sorted(a.get(key, [])), sorted(e.get(key, []))
        if len(fa) != len(fe) or not all(_close(x, y) for x, y in zip(fa, fe)):
            problems.append((key, fa[:3], fe[:3]))
    if problems:
        n_a = sum(len(v) for v in a.values())
        n_e = sum(len(v) for v in e.values())
        raise AssertionError(f"{label}: {n_a} rows vs {n_e} expected; first differences "
                             f"{problems[:5]}")
