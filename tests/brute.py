"""Plain-Python statements of results that SQL cannot state simply.

Each function reads the tables with pyarrow and computes the result row by
row, in the most direct way, for comparison with the Spark jobs.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq

INT64 = (-(1 << 63), (1 << 63) - 1)


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def distinct(rows: list[dict], *key: str) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = tuple(r[c] for c in key)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def reconcile(folder: str, timeout: int = 5000) -> list[tuple]:
    rows = [r for r in distinct(table(folder, "payment_events"), "seq")
            if r["order_id"] is not None]
    by_order = defaultdict(list)
    for r in rows:
        by_order[r["order_id"]].append(r)
    out = []

    def expire(order, rec):
        if rec["channel"] == "app":
            out.append((order, "third_party_missing", rec["seq"], rec["ts"], None, None,
                        rec["ts"] + timeout))
        else:
            out.append((order, "app_missing", None, None, rec["seq"], rec["ts"],
                        rec["ts"] + timeout))

    for order, recs in by_order.items():
        recs.sort(key=lambda r: (r["ts"], r["seq"]))
        pending = {}
        for r in recs:
            for ch in list(pending):
                if pending[ch]["ts"] + timeout < r["ts"]:
                    expire(order, pending.pop(ch))
            other = "third-party" if r["channel"] == "app" else "app"
            if other in pending:
                p = pending.pop(other)
                app, tp = (r, p) if r["channel"] == "app" else (p, r)
                out.append((order, "matched", app["seq"], app["ts"], tp["seq"], tp["ts"],
                            max(app["ts"], tp["ts"])))
            else:
                pending[r["channel"]] = r
        for rec in pending.values():
            expire(order, rec)
    return sorted(out, key=repr)


def reconciliation_summary(folder: str) -> list[tuple]:
    hours = defaultdict(lambda: [0, 0, 0])
    idx = {"matched": 0, "app_missing": 1, "third_party_missing": 2}
    for r in reconcile(folder):
        hours[r[6] // 3600000 * 3600000][idx[r[1]]] += 1
    return sorted(((h, *c) for h, c in hours.items()), key=repr)


def periodic_report(folder: str, interval: int = 1000) -> list[tuple]:
    rows = [r for r in distinct(table(folder, "page_views"), "seq")
            if r["username"] is not None and r["ts"] is not None]
    by_user = defaultdict(list)
    for r in rows:
        by_user[r["username"]].append(r["ts"])
    out = []
    for user, ts in by_user.items():
        ts.sort()
        deadline = None
        for t in ts:
            if deadline is None or t > deadline:
                deadline = t + interval
                out.append((user, deadline, sum(1 for x in ts if x <= deadline)))
    return sorted(out, key=repr)


def _decode_buy(value):
    if value is None:
        return None, None, False
    try:
        text = value.decode("utf-8")
        doc = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None, None, False
    if not isinstance(doc, dict):
        return None, None, False
    name = doc.get("name")
    name = name if isinstance(name, str) else None
    ts = doc.get("ts")
    if isinstance(ts, bool) or not isinstance(ts, (int, str)):
        ts = None
    elif isinstance(ts, str):
        ts = int(ts) if re.fullmatch(r"[0-9]+", ts) else None
    if ts is not None and not INT64[0] <= ts <= INT64[1]:
        ts = None
    return name, ts, True


def kafka_text(folder: str) -> list[tuple]:
    rows = distinct(table(folder, "kafka_records"), "topic", "partition", "offset")
    return sorted(((r["topic"], r["partition"], r["offset"],
                    None if r["value"] is None else r["value"].decode("utf-8", "replace"))
                   for r in rows), key=repr)


def kafka_json(folder: str) -> list[tuple]:
    rows = distinct(table(folder, "kafka_records"), "topic", "partition", "offset")
    return sorted(((r["topic"], r["partition"], r["offset"], *_decode_buy(r["value"]))
                   for r in rows), key=repr)


def kafka_buy_counts(folder: str, size: int = 5000, delay: int = 2000) -> list[tuple]:
    rows = distinct(table(folder, "kafka_records"), "topic", "partition", "offset")
    decoded = []
    for r in rows:
        name, ts, valid = _decode_buy(r["value"])
        if valid and name is not None and ts is not None:
            decoded.append((r["kafka_ts"], r["partition"], r["offset"], name, ts))
    decoded.sort(key=lambda x: x[:3])
    counts = defaultdict(int)
    top = None
    for _, _, _, name, ts in decoded:
        start = ts // size * size
        wm = None if top is None else top - delay - 1
        if wm is None or start + size - 1 > wm:
            counts[(name, start)] += 1
        top = ts if top is None else max(top, ts)
    return sorted(((n, s, s + size, c) for (n, s), c in counts.items()), key=repr)


def _java_split(line: str, sep: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _jvm_space(c: str) -> bool:
    """White space as the JVM's Character.isWhitespace defines it."""
    if c in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f":
        return True
    return unicodedata.category(c) in ("Zs", "Zl", "Zp") and c not in "\xa0\u2007\u202f"


def producer(folder: str) -> list[tuple]:
    out = []
    for r in table(folder, "producer_lines"):
        line = r["line"]
        if all(_jvm_space(c) for c in line):
            continue
        f = _java_split(line, ",")
        if len(f) < 3 or not re.fullmatch(r"[+-]?[0-9]+", f[1]) \
                or not re.fullmatch(r"[0-9]+", f[2]):
            continue
        ts, part = int(f[1]), int(f[2])
        if not INT64[0] <= ts <= INT64[1] or part > 7:
            continue
        value = json.dumps({"name": f[0], "ts": ts}, separators=(",", ":"), ensure_ascii=False)
        out.append((r["seq"], part, None, value))
    return sorted(out, key=repr)


def exact_users_per_hour(folder: str) -> dict[int, int]:
    users = defaultdict(set)
    for r in table(folder, "page_views"):
        if r["username"] is not None and r["ts"] is not None:
            users[r["ts"] // 3600000 * 3600000].add(r["username"])
    return {k: len(v) for k, v in users.items()}


def exact_url_counts_per_hour(folder: str) -> dict[int, dict[str, int]]:
    counts: dict[int, dict[str, int]] = defaultdict(lambda: defaultdict(int))
    for r in distinct(table(folder, "page_views"), "seq"):
        if r["url"] is not None and r["ts"] is not None:
            counts[r["ts"] // 3600000 * 3600000][r["url"]] += 1
    return counts


def vc_per_sensor_hour(folder: str) -> dict[tuple, list[int]]:
    vals = defaultdict(list)
    for r in distinct(table(folder, "sensor_readings"), "seq"):
        if r["vc"] is not None:
            vals[(r["id"], r["ts"] // 3600000 * 3600000)].append(r["vc"])
    return {k: sorted(v) for k, v in vals.items()}


def rank_ok(values: list[int], got: int, q: float) -> bool:
    """``got`` is a value whose 1-based rank lies within 0.01 n + 1 of q n."""
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks) if ranks else False

