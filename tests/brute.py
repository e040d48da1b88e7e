"""Plain-Python statements of the verdict and record rules, used to check the Spark operators."""

from __future__ import annotations

import json
import re

VERDICTS = ("transport_error", "http_error", "empty", "malformed", "no_records", "ok")


class Repeated(ValueError):
    pass


def _pairs(pairs):
    seen = {}
    for k, v in pairs:
        if k in seen:
            raise Repeated(k)
        seen[k] = v
    return seen


def _no_constants(name):
    raise ValueError(name)


def strict_load(text):
    """The single JSON value a text holds, or raise: no BOM, no trailing content, no repeated key."""
    return json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constants)


def at_path(value, path):
    if path == "$":
        return value, True
    node = value
    for part in path[2:].split("."):
        if not isinstance(node, dict) or part not in node:
            return None, False
        node = node[part]
    return node, True


def verdict(status, body, spec):
    if status is None:
        return "transport_error"
    if status < 200 or status > 299:
        return "http_error"
    if body is None or re.fullmatch(r"[ \t\r\n]*", body):
        return "empty"
    try:
        value = strict_load(body)
    except (ValueError, RecursionError):
        return "malformed"
    if spec is None:
        return "no_records"
    node, found = at_path(value, spec["record_path"])
    if not found or node is None:
        return "no_records"
    if isinstance(node, list):
        return "ok"
    if isinstance(node, dict) and not spec["require_array"]:
        return "ok"
    return "no_records"


def records(body, spec):
    node, _ = at_path(strict_load(body), spec["record_path"])
    if isinstance(node, list):
        return node
    return [node] if isinstance(node, dict) else []


# ---- whole-table statements over plain rows (lists of dicts) ----

import datetime as _dt
from collections import defaultdict as _dd


def load_rows(spark, folder, name):
    return [r.asDict(recursive=True) for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def spec_dicts(spark, folder):
    return {r["feed"]: r for r in load_rows(spark, folder, "feed_specs")}


def ok_rows(responses, specs):
    return [r for r in responses if verdict(r["status"], r["body"], specs.get(r["feed"])) == "ok"]


def newest_per(rows, key):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or (r["fetched_at"], r["body"]) > (best[k]["fetched_at"], best[k]["body"]):
            best[k] = r
    return best


def text_of(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":")) if isinstance(v, (dict, list)) else str(v)


def feed_counts(responses, specs, upto=None):
    rows = [r for r in ok_rows(responses, specs) if upto is None or r["run_date"] <= upto]
    snaps = newest_per(rows, lambda r: (r["feed"], r["request_key"]))
    out = _dd(int)
    for (feed, _), r in snaps.items():
        spec = specs[feed]
        for rec in records(r["body"], spec):
            value = rec.get(spec["key_field"]) if isinstance(rec, dict) else None
            out[(feed, text_of(value))] += 1
    return dict(out)


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def parse_published(v):
    if not isinstance(v, str) or not re.fullmatch(r"\d{8}T\d{6}", v):
        return None
    try:
        return _dt.datetime.strptime(v, "%Y%m%dT%H%M%S")
    except ValueError:
        return None


def articles(responses, specs, feed="news_sentiment"):
    spec = specs[feed]
    seen = {}
    for r in ok_rows(responses, specs):
        if r["feed"] != feed:
            continue
        for pos, rec in enumerate(records(r["body"], spec)):
            if not isinstance(rec, dict) or not is_int(rec.get("id")):
                continue
            a = seen.setdefault(rec["id"], {"first_seen": r["fetched_at"], "last_seen": r["fetched_at"], "appearances": 0, "_best": None})
            a["first_seen"] = min(a["first_seen"], r["fetched_at"])
            a["last_seen"] = max(a["last_seen"], r["fetched_at"])
            a["appearances"] += 1
            order = (r["fetched_at"], r["body"], -pos)
            if a["_best"] is None or order > a["_best"][0]:
                a["_best"] = (order, rec)
    out = {}
    for i, a in seen.items():
        rec = a["_best"][1]
        out[i] = {
            "title": text_of(rec.get("title")),
            "url": text_of(rec.get("url")),
            "published": parse_published(rec.get("published")),
            "source": text_of(rec.get("source")),
            "overall_score": num(rec.get("overall_score")),
            "overall_label": text_of(rec.get("overall_label")),
            "first_seen": a["first_seen"],
            "last_seen": a["last_seen"],
            "appearances": a["appearances"],
            "tickers": rec.get("tickers") if isinstance(rec.get("tickers"), list) else [],
        }
    return out
