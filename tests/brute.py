"""Plain-Python statements of the post rules, used as test oracles.

Each function works on Python values one message at a time.  They are
deliberately simple and slow: tests run them over small inputs and compare
the Spark jobs' output with theirs.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

JSON_WHITESPACE = " \t\n\r"
INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def decode(value: bytes | None) -> tuple[str | None, dict | None]:
    """(reason, post) for one message; exactly one of the two is None."""
    if value is None:
        return "blank", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    if text.strip(JSON_WHITESPACE) == "":
        return "blank", None
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "not_object", None
    entities = doc.get("entities")
    if entities is not None and not isinstance(entities, dict):
        return "bad_entities", None
    tags_raw = entities.get("hashtags") if isinstance(entities, dict) else None
    if tags_raw is not None and not isinstance(tags_raw, list):
        return "bad_entities", None

    def string(key):
        v = doc.get(key)
        return v if isinstance(v, str) else None

    raw_id = doc.get("id")
    post_id = None
    if isinstance(raw_id, int) and not isinstance(raw_id, bool):
        post_id = raw_id if INT64_MIN <= raw_id <= INT64_MAX else None
    elif isinstance(raw_id, str) and re.fullmatch(r"[0-9]+", raw_id, flags=re.ASCII):
        n = int(raw_id)
        post_id = n if n <= INT64_MAX else None

    raw_lang = doc.get("lang")
    if isinstance(raw_lang, str):
        lang = raw_lang
    elif isinstance(raw_lang, bool):
        lang = "true" if raw_lang else "false"
    elif isinstance(raw_lang, (int, float)):
        lang = json.dumps(raw_lang)
    else:
        lang = None

    hashtags = None
    if tags_raw is not None:
        hashtags = [
            item["text"]
            for item in tags_raw
            if isinstance(item, dict) and isinstance(item.get("text"), str)
        ]
    return None, {
        "id": post_id,
        "text": string("text"),
        "lang": lang,
        "source": string("source"),
        "created_at": string("created_at"),
        "hashtags": hashtags,
    }


_SOURCE = re.compile(r".+>(.+?)<.+")


def source_label(source: str | None) -> str | None:
    """First group of ``.+>(.+?)<.+`` searched in ``source`` ('.' skips only LF)."""
    if source is None:
        return None
    m = _SOURCE.search(source)
    if not m:
        return None
    return m.group(1) or None


_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_POST_TIME = re.compile(
    r"[^ ]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2}) ([0-9]{4})"
)
_ISO = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?"
    r"(Z|([+-])([0-9]{2})(?::?([0-9]{2}))?)"
)


def created_time(created_at: str | None) -> datetime | None:
    """Creation time in UTC to the second (naive), or None when it does not parse."""
    if created_at is None:
        return None
    m = _POST_TIME.fullmatch(created_at)
    try:
        if m:
            mon = next((i + 1 for i, name in enumerate(_MONTHS) if name.lower() == m.group(1).lower()), None)
            if mon is None:
                return None
            local = datetime(int(m.group(9)), mon, int(m.group(2)), int(m.group(3)), int(m.group(4)), int(m.group(5)))
            offset = timedelta(hours=int(m.group(7)), minutes=int(m.group(8)))
            return local - offset if m.group(6) == "+" else local + offset
        m = _ISO.fullmatch(created_at)
        if m:
            local = datetime(*(int(m.group(i)) for i in range(1, 7)))
            if m.group(8) == "Z":
                return local
            offset = timedelta(hours=int(m.group(10)), minutes=int(m.group(11) or 0))
            return local - offset if m.group(9) == "+" else local + offset
    except ValueError:
        return None
    return None


def minute_time(created_at: str | None) -> datetime | None:
    t = created_time(created_at)
    return None if t is None else t.replace(second=0)


def minute_label(created_at: str | None) -> str | None:
    return None if created_at is None else created_at[:16]


def is_ascii(tag: str) -> bool:
    return all(ord(c) < 128 for c in tag)


def tokens(text: str) -> set[str]:
    """Lower-cased tokens split on runs of non-(letter, number, underscore)."""
    parts = re.split(r"[^\w]+", text.lower())
    return {p for p in parts if p}


def utc(ts) -> datetime | None:
    """A timestamp as a naive UTC datetime (Spark returns session-zone naive)."""
    if ts is None:
        return None
    if ts.tzinfo is not None:
        return ts.astimezone(timezone.utc).replace(tzinfo=None)
    return ts
