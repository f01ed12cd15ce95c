"""Independent per-record models of the jobs, written with plain Python loops.

They process rows one at a time in arrival order, the way a keyed stream processor
does, and serve as the brute-force check of the Spark jobs.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

TS = re.compile(r"[+-]?[0-9]+")
TEMP = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)")


def split_keep_inner(value: str, delimiter: str) -> list[str]:
    if value == "":
        return [""]
    parts = value.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(s: str) -> str:
    start, end = 0, len(s)
    while start < end and ord(s[start]) <= 0x20:
        start += 1
    while end > start and ord(s[end - 1]) <= 0x20:
        end -= 1
    return s[start:end]


def parse_line(value: str):
    """(reason, id, timestamp, temperature); reason is None for a valid line."""
    fields = split_keep_inner(value, ",")
    if len(fields) < 3:
        return "fields", None, None, None
    ts_text = fields[1]
    if not TS.fullmatch(ts_text) or not (-(2**63) <= int(ts_text) < 2**63):
        return "timestamp", None, None, None
    temp_text = java_trim(fields[2])
    if not TEMP.fullmatch(temp_text):
        return "temperature", None, None, None
    body = temp_text.rstrip("fFdD") if not temp_text.endswith("Infinity") else temp_text
    if body.lstrip("+-") == "NaN":
        temp = math.nan
    else:
        temp = float(body)
    return None, fields[0], int(ts_text), temp


def java_double_text(v: float) -> str:
    """A double as the JVM's shortest-digit ``Double.toString`` writes it."""
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    sign = "-" if v < 0 else ""
    _, digits, exp = Decimal(repr(abs(v))).as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    sci = len(Decimal(repr(abs(v))).as_tuple().digits) + exp - 1
    if 1e-3 <= abs(v) < 1e7:
        if sci >= 0:
            whole = digits[: sci + 1].ljust(sci + 1, "0")
            frac = digits[sci + 1 :] or "0"
        else:
            whole = "0"
            frac = "0" * (-sci - 1) + digits
        return f"{sign}{whole}.{frac}"
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{sci}"


def gt(a: float, b: float) -> bool:
    return not (math.isnan(a) or math.isnan(b)) and a > b


def lt(a: float, b: float) -> bool:
    return not (math.isnan(a) or math.isnan(b)) and a < b


def temp_key(t: float):
    """Ordering key with NaN above every number."""
    return (1, 0.0) if math.isnan(t) else (0, t)


def load_lines(data_dir: str):
    return pq.read_table(f"{data_dir}/sensor_lines.parquet").to_pylist()


def valid_readings(data_dir: str):
    """Valid readings of sensor_lines in line_id order, as dicts."""
    out = []
    for row in sorted(load_lines(data_dir), key=lambda r: r["line_id"]):
        reason, sid, ts, temp = parse_line(row["value"])
        if reason is None:
            out.append({**row, "id": sid, "timestamp": ts, "temperature": temp})
    return out


def load_readings(data_dir: str):
    return sorted(pq.read_table(f"{data_dir}/readings.parquet").to_pylist(), key=lambda r: r["seq"])


def rolling_max(rows, order):
    best = {}
    out = []
    for r in rows:
        b = best.get(r["id"])
        if b is None or temp_key(r["temperature"]) > temp_key(b["temperature"]):
            best[r["id"]] = b = r
        out.append((r[order], r["id"], b[order], b["timestamp"], b["temperature"]))
    return out


def keyed_counts(rows, order):
    seen = defaultdict(int)
    out = []
    for r in rows:
        seen[r["id"]] += 1
        out.append((r[order], r["id"], seen[r["id"]]))
    return out


def jump_alerts(rows, order, threshold=10.0):
    last = {}
    out = []
    for r in rows:
        prev = last.get(r["id"])
        t = r["temperature"]
        if prev is not None and not math.isnan(t) and not math.isnan(prev) and abs(t - prev) >= threshold:
            out.append((r[order], r["id"], prev, t))
        last[r["id"]] = t
    return out


def rise_alerts(rows, order, clock, interval):
    """(set order, id, alert time) for every fired deadline, in the per-record model."""
    last = {}
    deadline = {}
    out = []
    for r in rows:
        k, t, now = r["id"], r["temperature"], clock(r)
        d = deadline.get(k)
        if d is not None and d[0] <= now:
            out.append((d[1], k, d[0]))
            deadline.pop(k)
            d = None
        prev = last.get(k, 4.9e-324)
        if gt(t, prev) and d is None:
            deadline[k] = (now + interval, r[order])
        elif lt(t, prev) and d is not None:
            deadline.pop(k)
        last[k] = t
    for k, (at, setter) in deadline.items():
        out.append((setter, k, at))
    return out


def count_window(rows, order, size=10, slide=2):
    hist = defaultdict(list)
    out = []
    for r in rows:
        h = hist[r["id"]]
        h.append(r["temperature"])
        if len(h) % slide == 0:
            window = h[-size:]
            out.append((r[order], r["id"], len(window), sum(window) / len(window)))
    return out


def lateness_classes(rows, order, size_ms=15000, delay=2000, lateness=60000):
    """(row, window_start_s, watermark, class) per row."""
    top = None
    out = []
    for r in rows:
        t = r["timestamp"] * 1000
        start = t - (t % size_ms)
        end = start + size_ms
        wm = None if top is None else top - delay
        if wm is None or wm < end - 1:
            cls = "on_time"
        elif wm < end - 1 + lateness:
            cls = "refire"
        else:
            cls = "late"
        out.append((r, start // 1000, wm, cls))
        top = t if top is None else max(top, t)
    return out


def coldest_with_lateness(rows, order):
    """Rows of the lateness window job: (tag, id, window_start, trigger, order, ts, temp)."""
    classified = lateness_classes(rows, order)
    on_time = {}
    kept = defaultdict(list)
    out = []

    def colder(a, b):
        return (temp_key(a["temperature"]), a[order]) < (temp_key(b["temperature"]), b[order])

    for r, ws, _, cls in classified:
        key = (r["id"], ws)
        if cls == "late":
            out.append(("late", r["id"], ws, r[order], r[order], r["timestamp"], r["temperature"]))
            continue
        if cls == "on_time":
            b = on_time.get(key)
            if b is None or colder(r, b):
                on_time[key] = r
        kept[key].append(r)
        if cls == "refire":
            best = None
            for x in kept[key]:
                if best is None or colder(x, best):
                    best = x
            out.append(("minTemp", r["id"], ws, r[order], best[order], best["timestamp"], best["temperature"]))
    for (sid, ws), b in on_time.items():
        out.append(("minTemp", sid, ws, None, b[order], b["timestamp"], b["temperature"]))
    return out
