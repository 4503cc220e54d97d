"""Decoding raw post messages into typed rows.

Every counting job reads the same few fields of a post.  Each message is
parsed exactly once with ``try_parse_json`` into a VARIANT, which keeps the
JSON type of every field visible.  That lets the typed columns keep exact
values: a JSON string stays a string, a number is not silently turned into
text where the post schema expects a string, and an ``id`` sent as a digit
string still becomes a number.  The parser is strict JSON (no comments,
single quotes or NaN) and never raises: it returns null for text that does
not parse.  It stops after the first complete value, so the text is parsed
as the array ``[<text>,<hash of the text>]``: two elements of which the
second is that hash mean the text held one JSON value and nothing after it.
That rejects glued messages and texts that close the array themselves.  Duplicate object keys are
allowed (the last wins) through the session setting in
``chirpstream.session``.

A message that is not a post gets a ``reason`` instead, tested in this order:

* ``invalid_utf8`` - the bytes are not valid UTF-8;
* ``blank``        - empty, only JSON white space, or no value at all (a
  null value, such as a Kafka tombstone);
* ``malformed``    - not valid JSON;
* ``not_object``   - valid JSON whose root is not an object;
* ``bad_entities`` - ``entities`` present and not null but not an object, or
  its ``hashtags`` present and not null but not a list.

Service notices and ``{}`` are objects, so they decode as posts with null
fields.  Nothing here raises on bad input, so a stream never stops on it.

The decoded row is emitted through a one-element ``inline`` generator.  A
filter on a decoded column (``reason IS NULL``, ``lang = 'en'``) then stays
above the generator: Catalyst cannot push it below the parse and copy the
parse into the filter once per reference, so each message is parsed once
whatever the query asks of it.  The expressions are SQL text, so building a
plan costs a handful of calls into the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# The four JSON white-space characters, as a SQL string literal.
JSON_WHITESPACE_SQL = r"' \t\n\r'"
# The same characters for Python-side use.
JSON_WHITESPACE = " \t\n\r"

# Columns of a decoded post, after the carried key columns.
POST_COLUMNS = ["id", "text", "lang", "source", "created_at", "hashtags"]
POST_TYPES = {
    "id": "BIGINT",
    "text": "STRING",
    "lang": "STRING",
    "source": "STRING",
    "created_at": "STRING",
    "hashtags": "ARRAY<STRING>",
}

REJECT_REASONS = ["invalid_utf8", "blank", "malformed", "not_object", "bad_entities"]


def _type_of(path: str) -> str:
    """SQL for the JSON type name of a field of ``_doc``; null when missing."""
    return f"schema_of_variant(variant_get(_doc, '{path}'))"


# The document of ``[<text>,<hash>]`` when the text held exactly one JSON value.
_ONE_VALUE_SQL = """
CASE WHEN try_variant_get(_wrapped, '$[1]', 'bigint') = xxhash64(_text) AND variant_get(_wrapped, '$[2]') IS NULL
     THEN variant_get(_wrapped, '$[0]') END
"""

# Reason a message is not a post; null for posts.
_REASON_SQL = f"""
CASE
  WHEN _text IS NULL THEN 'blank'
  WHEN NOT is_valid_utf8(_text) THEN 'invalid_utf8'
  WHEN _stripped = '' THEN 'blank'
  WHEN _doc IS NULL THEN 'malformed'
  WHEN NOT startswith(_stripped, '{{') THEN 'not_object'
  WHEN _ent_type IS NOT NULL AND _ent_type <> 'VOID' AND NOT startswith(_ent_type, 'OBJECT')
    THEN 'bad_entities'
  WHEN _tag_type IS NOT NULL AND _tag_type <> 'VOID' AND NOT startswith(_tag_type, 'ARRAY')
    THEN 'bad_entities'
END
"""


def _string_field(name: str) -> str:
    """The field when it is a JSON string, else null."""
    return (
        f"CASE WHEN {_type_of('$.' + name)} = 'STRING' "
        f"THEN variant_get(_doc, '$.{name}', 'string') END"
    )


# Whole-value pattern of ASCII digits, as a SQL string literal.
_DIGITS_SQL = r"'\\A[0-9]+\\z'"

def _id_sql(path: str) -> str:
    """A JSON integer that fits 64 bits, or a JSON string of ASCII digits."""
    text = f"variant_get(_doc, '{path}', 'string')"
    return f"""
CASE {_type_of(path)}
  WHEN 'BIGINT' THEN variant_get(_doc, '{path}', 'bigint')
  WHEN 'STRING' THEN CASE WHEN {text} RLIKE {_DIGITS_SQL} THEN try_cast({text} AS BIGINT) END
END
"""


# The number as written in the message: the first field of that name, on any level, with its value.
_LANG_NUMBER_SQL = r"""
get(filter(regexp_extract_all(_text, '"lang"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1),
           n -> try_cast(n AS DOUBLE) = variant_get(_doc, '$.lang', 'double')), 0)
"""

# A JSON string, or the JSON text of a number or boolean.
_LANG_SQL = f"""
CASE
  WHEN {_type_of('$.lang')} = 'STRING' THEN variant_get(_doc, '$.lang', 'string')
  WHEN {_type_of('$.lang')} IN ('BIGINT', 'DOUBLE', 'FLOAT', 'BOOLEAN')
    OR startswith({_type_of('$.lang')}, 'DECIMAL')
    THEN coalesce(CASE WHEN {_type_of('$.lang')} <> 'BOOLEAN' THEN {_LANG_NUMBER_SQL} END, from_json(_text, 'lang STRING').lang)
END
"""

# The string ``text`` of each hashtag item, in order, skipping the rest.
_HASHTAGS_SQL = """
CASE WHEN startswith(_tag_type, 'ARRAY') THEN
  filter(
    transform(
      variant_get(_doc, '$.entities.hashtags', 'array<variant>'),
      item -> CASE WHEN schema_of_variant(variant_get(item, '$.text')) = 'STRING'
                   THEN variant_get(item, '$.text', 'string') END),
    t -> t IS NOT NULL)
END
"""

_FIELD_SQL = {
    "id": _id_sql("$.id"),
    "text": _string_field("text"),
    "lang": _LANG_SQL,
    "source": _string_field("source"),
    "created_at": _string_field("created_at"),
    "hashtags": _HASHTAGS_SQL,
    # The posting account, decoded only on request.
    "user_id": _id_sql("$.user.id"),
    # The post that a deletion notice names, decoded only on request.
    "deleted_id": _id_sql("$.delete.status.id"),
    # The number of posts that a limit notice says were withheld, decoded only on request.
    "track": f"CASE WHEN {_type_of('$.limit.track')} = 'BIGINT' AND variant_get(_doc, '$.limit.track', 'bigint') >= 0 "
    "THEN variant_get(_doc, '$.limit.track', 'bigint') END",
}


def _decoded_struct_sql(columns: list[str]) -> str:
    """One struct per message: ``reason`` plus the post fields (null for rejects)."""
    parts = ["'reason', _reason"]
    for name in columns:
        # Any object can be a notice, also one that is no post for its entities.
        readable = "coalesce(_reason, 'bad_entities') = 'bad_entities'" if name in ("deleted_id", "track") else "_reason IS NULL"
        parts.append(
            f"'{name}', CAST(CASE WHEN {readable} THEN {_FIELD_SQL[name]} END AS {POST_TYPES.get(name, 'BIGINT')})"
        )
    return f"array(named_struct({', '.join(parts)}))"


def _quoted(name: str) -> str:
    return f"`{name}`"


def decode_frame(
    df: DataFrame,
    value: str = "value",
    carry: list[str] | None = None,
    with_account: bool = False,
    with_deletions: bool = False,
    with_limits: bool = False,
) -> DataFrame:
    """Decode the ``value`` column of ``df`` into ``reason`` plus post fields.

    ``value`` may be BINARY (topic records) or STRING (archive lines).  The
    ``carry`` columns are passed through.  ``reason`` is null for posts; the
    post fields are null for rejects.  The result keeps ``value`` unchanged.
    ``with_account`` adds ``user_id``, the id of the posting account, and
    ``with_deletions`` adds ``deleted_id``, the post that a notice deletes, and
    ``with_limits`` ``track``, how many posts a notice says were withheld.
    """
    carry = list(carry if carry is not None else [c for c in df.columns if c != value])
    keep = [_quoted(c) for c in carry]
    parsed = df.selectExpr(
        *keep,
        f"{_quoted(value)} AS _raw",
        f"CAST({_quoted(value)} AS STRING) AS _text",
    ).selectExpr(
        "*",
        f"btrim(_text, {JSON_WHITESPACE_SQL}) AS _stripped",
        "try_parse_json(concat('[', _text, ',', xxhash64(_text), ']')) AS _wrapped",
    ).selectExpr(*keep, "_raw", "_text", "_stripped", f"{_ONE_VALUE_SQL} AS _doc")
    typed = parsed.selectExpr(
        "*",
        f"{_type_of('$.entities')} AS _ent_type",
        f"{_type_of('$.entities.hashtags')} AS _tag_type",
    ).selectExpr(*keep, "_raw", "_text", "_doc", "_tag_type", f"{_REASON_SQL} AS _reason")
    columns = [*POST_COLUMNS, *["user_id"] * with_account, *["deleted_id"] * with_deletions, *["track"] * with_limits]
    out = [f"_raw AS {_quoted(value)}", "reason", *columns]
    return typed.selectExpr(*keep, "_raw", f"inline({_decoded_struct_sql(columns)})").selectExpr(*keep, *out)


# Reference statement of the decoder and the derived post fields in plain
# SQL (DuckDB dialect), as common table expressions ``raw``, ``checked``
# (every message with its reject reason), ``posts`` (decoded posts) and
# ``fields`` (posts with source_label, minutes and created_time).  Tests run
# the jobs' reference SQL built on it and compare with the Spark jobs.
# DuckDB's JSON reader accepts NaN and keeps the first of repeated keys; the
# jobs reject NaN and keep the last key.
def _reference_ctes(raw_select: str, keys: str, prefix: str = "") -> str:
    raw, checked, docs, posts, fields = (f"{prefix}{n}" for n in ["raw", "checked", "docs", "posts", "fields"])
    return f"""
{raw} AS ({raw_select}),
{checked} AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'blank'
      WHEN txt IS NULL THEN 'invalid_utf8'
      WHEN trim(txt, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'blank'
      WHEN NOT json_valid(txt) THEN 'malformed'
      WHEN json_type(CAST(txt AS JSON)) <> 'OBJECT' THEN 'not_object'
      WHEN coalesce(json_type(CAST(txt AS JSON), '$.entities'), 'NULL') NOT IN ('OBJECT', 'NULL')
        THEN 'bad_entities'
      WHEN coalesce(json_type(CAST(txt AS JSON), '$.entities.hashtags'), 'NULL') NOT IN ('ARRAY', 'NULL')
        THEN 'bad_entities'
    END AS reason
  FROM {raw}
),
{docs} AS (SELECT *, CAST(txt AS JSON) AS doc FROM {checked} WHERE reason IS NULL),
{posts} AS (
  SELECT {keys}, value,
    CASE
      WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(doc, '$.id') AS BIGINT)
      WHEN json_type(doc, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.id'), '[0-9]+')
        THEN try_cast(json_extract_string(doc, '$.id') AS BIGINT)
    END AS id,
    CASE WHEN json_type(doc, '$.text') = 'VARCHAR' THEN json_extract_string(doc, '$.text') END AS text,
    CASE WHEN json_type(doc, '$.lang') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
      THEN json_extract_string(doc, '$.lang') END AS lang,
    CASE WHEN json_type(doc, '$.source') = 'VARCHAR' THEN json_extract_string(doc, '$.source') END AS source,
    CASE WHEN json_type(doc, '$.created_at') = 'VARCHAR' THEN json_extract_string(doc, '$.created_at') END
      AS created_at,
    CASE WHEN json_type(doc, '$.entities.hashtags') = 'ARRAY' THEN
      [json_extract_string(x, '$.text') FOR x IN json_extract(doc, '$.entities.hashtags[*]')
       IF json_type(x, '$.text') = 'VARCHAR']
    END AS hashtags
  FROM {docs}
),
{fields} AS (
  SELECT *,
    NULLIF(regexp_extract(source, '.+>(.+?)<.+', 1), '') AS source_label,
    substr(created_at, 1, 16) AS minutes,
    CASE
      WHEN regexp_full_match(created_at,
             '[^ ]{{3}} [A-Za-z]{{3}} [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}')
        THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC'
      WHEN regexp_full_match(created_at,
             '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)')
        THEN date_trunc('second', try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC')
    END AS created_time
  FROM {posts}
)"""


TOPIC_POSTS_REFERENCE_CTES = _reference_ctes(
    "SELECT kafka_partition, kafka_offset, arrived_at AT TIME ZONE 'UTC' AS arrived_at, value, "
    "try(decode(value)) AS txt FROM post_messages",
    "kafka_partition, kafka_offset, arrived_at",
)
# The archive's lines decoded by the same rules, as ``archive_raw``,
# ``archive_checked``, ``archive_posts`` and ``archive_fields``.
ARCHIVE_POSTS_REFERENCE_CTES = _reference_ctes(
    "SELECT file_name, line_no, line AS value, line AS txt FROM archive_lines",
    "file_name, line_no",
    prefix="archive_",
)
