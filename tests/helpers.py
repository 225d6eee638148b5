"""Plain-Python versions of the service's rules, and result comparison."""

from __future__ import annotations

import csv
import datetime as dt
import json
import math
from collections import Counter

import duckdb

PUNCT = '.()!|?;"/,~{}-`'
PREFIXES = ("@", "http", '"', "&", "rt")


def clean(text: str) -> str:
    """The scorer's cleaning rules written with str methods."""
    t = text.strip().lower()
    for ch in PUNCT:
        t = t.replace(ch, "")
    return " ".join(w for w in t.split() if not w.startswith(PREFIXES))


def tokenize(sentence: str) -> list[str]:
    """Lower-case, split at each of space, tab, LF, VT, FF, CR; trailing empties dropped."""
    low = sentence.lower()
    parts: list[str] = []
    cur = []
    for ch in low:
        if ch in " \t\n\x0b\x0c\r":
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    if low == "":
        return [""]
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def parse_csv_line(line: str):
    """(label, sentence, tweet) or a reject reason, by Python's csv reader."""
    if len(line) == 0:
        return "empty"
    fields = next(csv.reader([line]))
    if len(fields) < 4:
        return "short"
    lab = fields[1].strip()
    body = lab[1:] if lab[:1] in "+-" else lab
    if not body or not all("0" <= c <= "9" for c in body):
        return "label"
    return (int(lab), fields[3].strip(), fields[3])


def decode(value: bytes | None):
    """('ok', obj) or (reason, None) for a message value."""
    if value is None or len(value) == 0:
        return "corrupt", None
    try:
        obj = json.loads(value.decode("utf-8"))
    except Exception:
        return "corrupt", None
    if not isinstance(obj, dict):
        return "not_object", None
    if obj.get("text") is None:
        return "no_text", None
    if not isinstance(obj["text"], str):
        return "bad_text", None
    return "ok", obj


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(sql: str, base_dir: str, tables) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
