"""Expected results of the topic and archive jobs, computed in plain Python.

The tables are read with PyArrow and every rule is applied row by row with
the helpers of ``brute``.  Results are lists of tuples so tests can compare
them with collected Spark rows as multisets.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq

import brute


def read_rows(tables_dir: str, name: str) -> list[dict]:
    rows = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, datetime):
                r[k] = brute.utc(v)
    return rows


def topic(tables_dir: str) -> list[dict]:
    """Every topic message with its decode: reason plus post fields."""
    out = []
    for m in read_rows(tables_dir, "post_messages"):
        reason, post = brute.decode(m["value"])
        out.append({**m, "reason": reason, **(post or {})})
    return out


def posts(messages: list[dict]) -> list[dict]:
    return [m for m in messages if m["reason"] is None]


def archive(tables_dir: str) -> list[dict]:
    """Archive lines decoded with the topic rules (the line is the value)."""
    out = []
    for line in read_rows(tables_dir, "archive_lines"):
        reason, post = brute.decode(line["line"].encode("utf-8"))
        out.append({**line, "reason": reason, **(post or {})})
    return out


def english_tags(ps: list[dict], lang: str = "en"):
    for p in ps:
        if p["lang"] == lang:
            yield from (p["hashtags"] or [])


def lang_counts(ps) -> Counter:
    return Counter(p["lang"] for p in ps if p["lang"] is not None)


def hashtag_counts(ps, letters_only: bool = False) -> Counter:
    def keep(t: str) -> bool:
        if letters_only:
            return t != "" and all(("A" <= c <= "Z") or ("a" <= c <= "z") for c in t)
        return brute.is_ascii(t)

    return Counter(t for t in english_tags(ps) if keep(t))


def source_counts(ps) -> Counter:
    labels = (brute.source_label(p["source"]) for p in ps)
    return Counter(lbl for lbl in labels if lbl is not None)


def dimension_counts(ps) -> dict[str, Counter]:
    return {"lang": lang_counts(ps), "hashtags": hashtag_counts(ps), "source": source_counts(ps)}


def stacked(counts: dict[str, Counter]) -> list[tuple]:
    return [(d, k, n) for d, c in counts.items() for k, n in c.items()]


def top_k(counter: Counter, k: int) -> list[tuple]:
    """(key, rank, cnt) of the k highest counts, ties by key in code-point order."""
    best = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(key, i + 1, n) for i, (key, n) in enumerate(best)]


def trend_events(ps, lang: str = "en") -> list[dict]:
    out = []
    for p in ps:
        if p["lang"] != lang or p["created_at"] is None:
            continue
        for pos, tag in enumerate(p["hashtags"] or []):
            out.append(
                {
                    "kafka_partition": p.get("kafka_partition"),
                    "kafka_offset": p.get("kafka_offset"),
                    "pos": pos,
                    "minutes": brute.minute_label(p["created_at"]),
                    "minute_ts": brute.minute_time(p["created_at"]),
                    "hashtags": tag,
                }
            )
    return out


def window_start(ts: datetime | None, seconds: int = 10) -> datetime | None:
    """Start of the ``seconds``-long window holding ``ts`` (whole seconds since the epoch)."""
    if ts is None:
        return None
    epoch = datetime(1970, 1, 1)
    secs = math.floor((ts - epoch).total_seconds())
    return epoch + timedelta(seconds=secs - secs % seconds)


def window_counts(ps, when) -> list[tuple]:
    """(dimension, window_start, key, count) with the window of ``when(post)``."""
    groups: dict[datetime, list[dict]] = defaultdict(list)
    for p in ps:
        w = window_start(when(p))
        if w is not None:
            groups[w].append(p)
    return [(d, w, k, n) for w, g in groups.items() for (d, k, n) in stacked(dimension_counts(g))]


def tokens_match(text: str | None, phrase: str) -> bool:
    if text is None:
        return False
    want = brute.tokens(phrase)
    return bool(want) and want <= brute.tokens(text)


def tracked(phrases: list[dict]) -> list[dict]:
    return [p for p in phrases if p["removed_at"] is None]


def keyword_kept(ps, phrases) -> list[dict]:
    live = tracked(phrases)
    return [p for p in ps if any(tokens_match(p["text"], ph["phrase"]) for ph in live)]
