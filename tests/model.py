"""Plain-Python statements of the record rules, used as brute-force checks on small tables."""

from __future__ import annotations

import json
import re

RAW = [
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
]
INTS = ("index", "downloaded")
I32 = (-(2**31), 2**31 - 1)
I64 = (-(2**63), 2**63 - 1)


def load_object(text):
    """The JSON object the text holds, or None when it is not exactly one JSON object."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def _json_text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v) if not isinstance(v, float) else repr(v)


def parse(text, bounds=I32):
    """Permissive parse into the 11 raw fields."""
    obj = load_object(text)
    if obj is None:
        return dict.fromkeys(RAW)
    out = {}
    for f in RAW:
        v = obj.get(f)
        if f in INTS:
            ok = isinstance(v, int) and not isinstance(v, bool) and bounds[0] <= v <= bounds[1]
            out[f] = v if ok else None
        else:
            out[f] = None if v is None else v if isinstance(v, str) else _json_text(v)
    return out


def decode(b):
    return None if b is None else b.decode("utf-8", "replace")


def validate(text):
    """(accepted, errors, coerced fields) under the strict ingest model."""
    obj = load_object(text)
    if obj is None:
        return False, ["__root__"], dict.fromkeys(RAW)
    errors, values = [], {}
    for f in RAW:
        v = obj.get(f)
        out = None
        if f in INTS:
            if isinstance(v, bool):
                out = int(v)
            elif isinstance(v, int):
                out = v
            elif isinstance(v, float):
                out = int(v)
            elif isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
                out = int(v.strip())
            if out is not None and not (I64[0] <= out <= I64[1]):
                out = None
        else:
            if isinstance(v, bool):
                out = "True" if v else "False"
            elif isinstance(v, str):
                out = v
            elif isinstance(v, (int, float)):
                out = str(v)
        if out is None:
            errors.append(f)
        values[f] = out
    if errors:
        return False, errors, dict.fromkeys(RAW)
    return True, [], values


def legacy_followers(t):
    if t is None:
        return None
    s = t.replace("k", "000").replace("M", "000000").strip(" \t\n\r\f\v")
    m = re.fullmatch(r"([+-]?[0-9]+)(?:\.[0-9]*)?", s)
    if m:
        v = int(m.group(1))
        return v if I32[0] <= v <= I32[1] else None
    if re.fullmatch(r"[+-]?\.[0-9]*", s):
        return 0
    return None


def tags(t):
    return None if t is None else t.split(",")


def tag_count(t):
    return -1 if t is None else len(t.split(","))


def location(t):
    return None if t is None else t[15:]


def clean_keyed(p):
    return {
        "unique_id": p["unique_id"],
        "category": p["category"],
        "title": p["title"],
        "description": p["description"],
        "index_var": p["index"] if p["index"] is None or I32[0] <= p["index"] <= I32[1] else None,
        "follower_count": legacy_followers(p["follower_count"]),
        "tag_list": p["tag_list"],
        "is_image_or_video": p["is_image_or_video"],
        "image_src": p["image_src"],
        "downloaded": p["downloaded"] if p["downloaded"] is None or I32[0] <= p["downloaded"] <= I32[1] else None,
        "save_location": location(p["save_location"]),
        "tag_list_count": tag_count(p["tag_list"]),
    }


def main_records(topic_rows):
    """Post-topic rows, each (partition, offset) once."""
    seen = {}
    for r in topic_rows:
        if r["topic"] == "pin-posts":
            seen.setdefault((r["partition"], r["offset"]), r)
    return list(seen.values())


def scaled_followers(t):
    if t is None:
        return None
    s = t.strip(" \t\n\r\f\v")
    m = re.fullmatch(r"([0-9]{1,12}(?:\.[0-9]{1,6})?)([kKmM]?)", s)
    if not m:
        return None
    from decimal import Decimal
    from math import floor

    factor = {"": 1, "k": 1000, "m": 1000000}[m.group(2).lower()]
    return floor(Decimal(m.group(1)) * factor)


def clean_stream(p):
    return {
        "category": p["category"],
        "index": p["index"],
        "unique_id": p["unique_id"],
        "title": p["title"],
        "description": p["description"],
        "follower_count": legacy_followers(p["follower_count"]),
        "tag_list": p["tag_list"],
        "is_image_or_video": p["is_image_or_video"],
        "image_src": p["image_src"],
        "downloaded": p["downloaded"],
        "save_location": location(p["save_location"]),
        "tag_list_clean": tags(p["tag_list"]),
        "number_of_tags": tag_count(p["tag_list"]),
    }


def valid_utf8(b):
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def reject_reason(value):
    if value is None:
        return "null_value"
    if not valid_utf8(value):
        return "bad_utf8"
    obj = load_object(decode(value))
    if obj is None:
        return "not_json"
    if not isinstance(obj.get("unique_id"), str):
        return "no_unique_id"
    return None


def usable_id(uid):
    return uid is not None and uid != "" and "/" not in uid
