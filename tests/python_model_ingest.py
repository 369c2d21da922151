"""A plain-Python model of message ingest, used to check the Spark operators row by row."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import hashlib
import json
import re

B64 = re.compile(r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d{1,7}))?(Z|[+-]\d{2}:\d{2})?$", re.ASCII)
FIELDS = {"ts": str, "service": str, "severity": str, "status_code": int, "latency_ms": int, "message": str,
          "trace_id": str, "request_path": str, "env": str, "deploy_id": str}
UUID = re.compile(r"\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b")


class Duplicate(ValueError):
    pass


class Obj(list):
    """A JSON object as its (key, value) pairs in written order."""


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return Obj(pairs)


def strict_json(text):
    """Parsed JSON keeping key order as lists of pairs, or None when invalid or keys repeat."""
    try:
        return json.loads(text, object_pairs_hook=_no_dups)
    except (ValueError, TypeError):
        return None


def payload_of(body):
    env = strict_json(body)
    if not isinstance(env, Obj):
        return None
    message = dict(env).get("message")
    if not isinstance(message, Obj):
        return None
    data = dict(message).get("data")
    if not isinstance(data, str) or not B64.match(data):
        return None
    try:
        raw = base64.b64decode(data, validate=True)
    except binascii.Error:
        return None
    return raw.decode("utf-8", errors="replace")


def bind(payload):
    doc = strict_json(payload)
    if not isinstance(doc, Obj):
        return None
    out = {name: None for name in FIELDS}
    for key, value in doc:  # later spellings overwrite earlier ones
        norm = key.replace("_", "").lower()
        for name, kind in FIELDS.items():
            if name.replace("_", "") == norm:
                if value is not None:
                    if kind is int and (isinstance(value, bool) or not isinstance(value, int)):
                        return None
                    if kind is str and not isinstance(value, str):
                        return None
                out[name] = value
    return out


def parse_ts(text):
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(8) or "").ljust(7, "0")[:6]
    try:
        base = dt.datetime(y, mo, d, h, mi, s, int(frac or 0))
    except ValueError:
        return None
    zone = m.group(9)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        base = base - sign * dt.timedelta(hours=hh, minutes=mm)
    return base


def blank(s):
    return s is None or s.strip() == "" or all(c.isspace() for c in s)


def template(message):
    if blank(message):
        return None
    t = UUID.sub("<UUID>", message)
    t = re.sub(r"\d+", "<NUM>", t)
    t = re.sub(r"\s+", " ", t)
    return t.strip(" ")


def signature(message):
    t = template(message)
    return None if t is None else hashlib.sha256(t.encode("utf-8")).hexdigest()[:16].upper()


def judge(body):
    """(reason, fields with ts) for one pushed body."""
    payload = payload_of(body)
    if payload is None:
        return "Invalid Pub/Sub message format.", None
    fields = bind(payload)
    if fields is None:
        return "Invalid JSON payload.", None
    ts = None
    if fields["ts"] is not None:
        ts = parse_ts(fields["ts"])
        if ts is None:
            return "Invalid JSON payload.", None
    if ts is None or ts == dt.datetime(1, 1, 1):
        return "Missing required field: ts", None
    if blank(fields["service"]):
        return "Missing required field: service", None
    if blank(fields["message"]):
        return "Missing required field: message", None
    fields["ts"] = ts
    return None, fields
