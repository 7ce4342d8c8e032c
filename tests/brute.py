"""Plain-Python statements of the rules, used as the expected side of tests."""

from __future__ import annotations

import contextlib
import io
import json
import math

INT_RANGE = (-(2**31), 2**31 - 1)
LONG_RANGE = (-(2**63), 2**63 - 1)
FIELDS = ("id", "timestamp", "latitude", "longitude", "altitude", "dangerousity")
NULLS = (None,) * 6


def _reject(token):
    raise ValueError(token)


def decode(body) -> tuple:
    """Six fields of one JSON object body (bytes or str); six nulls otherwise."""
    if body is None:
        return NULLS
    text = bytes(body).decode("utf-8", errors="replace") if not isinstance(body, str) else body
    try:
        obj = json.loads(text, parse_constant=_reject)
    except (ValueError, RecursionError):
        return NULLS
    if not isinstance(obj, dict):
        return NULLS

    def integer(v, lo, hi):
        if isinstance(v, bool) or not isinstance(v, int):
            return None
        return v if lo <= v <= hi else None

    def double(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, (int, float)):
            return float(v) if abs(float(v)) < math.inf else None
        return float("nan") if v == "NaN" else None

    return (
        integer(obj.get("id"), *INT_RANGE),
        integer(obj.get("timestamp"), *LONG_RANGE),
        double(obj.get("latitude")),
        double(obj.get("longitude")),
        double(obj.get("altitude")),
        double(obj.get("dangerousity")),
    )


def is_alert(score) -> bool:
    return score is not None and (math.isnan(score) or score > 0.9)


def canon(v):
    """Hashable, order-free form: NaN equals NaN, -0.0 equals 0.0."""
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(df) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


def java_double(x) -> str:
    """Java's Double.toString for a finite or special double."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    r = repr(x)
    if 1e-3 <= abs(x) < 1e7:
        if "e" in r:
            r = format(x, "f")
        return r if "." in r else r + ".0"
    digits = repr(x).replace("-", "")
    if "e" in digits:
        m, _, e = digits.partition("e")
        m = m.replace(".", "")
        exp10 = int(e)
    else:
        ip, _, fp = digits.partition(".")
        if ip != "0":
            m, exp10 = (ip + fp), len(ip) - 1
        else:
            nz = len(fp) - len(fp.lstrip("0"))
            m, exp10 = fp[nz:], -(nz + 1)
    m = m.rstrip("0") or "0"
    sign = "-" if x < 0 else ""
    return f"{sign}{m[0]}.{m[1:] or '0'}E{exp10}"


def explain(df, mode: str = "formatted") -> str:
    """The text ``df.explain(mode)`` prints."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def csv_lines(folder: str) -> list[str]:
    """Lines of a CSV folder's part files, in part-file order."""
    import glob
    import os

    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh)
    return out
