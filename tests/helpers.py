import math


def norm(value, digits=9):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) if abs(value) < 1e12 else value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.items()))
    return value


def rows_of(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def same_rows(actual, expected):
    a = sorted((norm(tuple(r)) for r in actual), key=repr)
    e = sorted((norm(tuple(r)) for r in expected), key=repr)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"


def _close(u, v, rel) -> bool:
    if isinstance(u, float) and isinstance(v, float):
        if math.isnan(u) or math.isnan(v):
            return math.isnan(u) and math.isnan(v)
        return math.isclose(u, v, rel_tol=rel, abs_tol=1e-9)
    if isinstance(u, (list, tuple)) and isinstance(v, (list, tuple)):
        return len(u) == len(v) and all(_close(x, y, rel) for x, y in zip(u, v))
    if isinstance(u, dict) and isinstance(v, dict):
        return u.keys() == v.keys() and all(_close(u[k], v[k], rel) for k in u)
    return u == v


def close_rows(actual, expected, rel=1e-9):
    """Row sets equal, with floats (also inside lists and maps) compared by relative tolerance."""
    a = sorted((tuple(r) for r in actual), key=lambda r: repr(norm(r, 6)))
    e = sorted((tuple(r) for r in expected), key=lambda r: repr(norm(r, 6)))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert _close(list(x), list(y), rel), f"{x} != {y}"
