"""Column functions over decoded post fields.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Client name inside the ``source`` markup: the first group of this pattern,
# searched in the whole value.  ``(?d)`` makes only a line feed end a line,
# so ``.`` also matches U+2028 and carriage returns inside a client name.
SOURCE_LABEL_PATTERN = r"(?d).+>(.+?)<.+"

# Minute labels are the first 16 characters of ``created_at``.
MINUTE_LABEL_LENGTH = 16

# 'Mon Mar 02 00:00:44 +0000 2026': the weekday is skipped, not checked.
_POST_TIME_FORM = r"\A[^ ]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"
_POST_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"
# ISO-8601 date-time with a Z or numeric offset and an optional fraction.
_ISO_TIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)


def source_label(source: Column) -> Column:
    """Client name from its HTML anchor; null when absent or unmatched.

    The greedy start makes the label the text after the last ``>`` that is
    still followed by ``<`` and one more character.  Entities such as
    ``&amp;`` stay escaped.
    """
    return F.nullif(F.regexp_extract(source, SOURCE_LABEL_PATTERN, 1), F.lit(""))


def minute_label(created_at: Column) -> Column:
    """First 16 characters of ``created_at``: a text label per minute."""
    return F.substring(created_at, 1, MINUTE_LABEL_LENGTH)


def created_time(created_at: Column) -> Column:
    """Creation time in UTC to the second, or null when it does not parse."""
    post_form = F.try_to_timestamp(F.substring(created_at, 5, 1 << 20), F.lit(_POST_TIME_PATTERN))
    iso = created_at.try_cast("timestamp")
    parsed = (
        F.when(created_at.rlike(_POST_TIME_FORM), post_form)
        .when(created_at.rlike(_ISO_TIME), iso)
    )
    return F.date_trunc("second", parsed)


def minute_time(created_at: Column) -> Column:
    """Creation time truncated to the minute; null when it does not parse."""
    return F.date_trunc("minute", created_time(created_at))


def is_ascii(tag: Column) -> Column:
    """True when every code point is below 128 (digits and ``_`` pass)."""
    return F.octet_length(tag) == F.char_length(tag)


def is_ascii_letters(tag: Column) -> Column:
    """True for one or more characters, each in A-Z or a-z."""
    return tag.rlike(r"\A[A-Za-z]+\z")


def has_non_ascii(tag: Column) -> Column:
    """True when at least one code point is 128 or above."""
    return F.octet_length(tag) != F.char_length(tag)


# Token separator of the keyword rule: any run of characters that are not
# Unicode letters, numbers or underscore.
TOKEN_SEPARATOR = r"[^\p{L}\p{N}_]+"


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of ``text``, empty tokens dropped."""
    parts = F.split(F.lower(text), TOKEN_SEPARATOR)
    return F.filter(parts, lambda t: t != "")
