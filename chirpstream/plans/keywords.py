"""Jobs around the collector's tracked phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chirpstream.operators import counts, keyword
from chirpstream.operators import posts as post_ops
from chirpstream.plans import job
from chirpstream.plans.topic import TOPIC_REFERENCE_CTES, topic_posts
from chirpstream.sources import tables


@job
def keyword_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts whose text matches a currently tracked phrase."""
    return keyword.keyword_filter(
        topic_posts(spark, tables_dir),
        tables.track_phrases(spark, tables_dir),
        post_ops.TOPIC_KEYS,
        carry=["id", "text"],
    )


@job
def phrase_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts matched by each phrase, tracked or removed."""
    return keyword.phrase_match_counts(
        topic_posts(spark, tables_dir), tables.track_phrases(spark, tables_dir), post_ops.TOPIC_KEYS
    )


@job
def keyword_filtered_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language, hashtag and client counts over posts matching the phrases."""
    kept = keyword.keyword_filter(
        topic_posts(spark, tables_dir),
        tables.track_phrases(spark, tables_dir),
        post_ops.TOPIC_KEYS,
        carry=["lang", "source", "hashtags"],
    )
    return counts.dimension_counts(kept)


# Reference statements in plain SQL (DuckDB dialect); tests compare them
# with the jobs.  Tokens: lower-cased text split on runs of characters that
# are not letters, numbers or underscore, empty tokens dropped.
_TOKENS_SQL = "list_filter(regexp_split_to_array(lower({}), '[^\\p{{L}}\\p{{N}}_]+'), lambda t: t <> '')"

PHRASE_MATCH_CTES = f"""{TOPIC_REFERENCE_CTES},
phrase_tokens AS (
  SELECT phrase_id, phrase, removed_at, list_distinct({_TOKENS_SQL.format("phrase")}) AS toks FROM track_phrases
),
post_tokens AS (SELECT *, {_TOKENS_SQL.format("text")} AS toks FROM fields WHERE text IS NOT NULL),
matches AS (
  SELECT p.kafka_partition, p.kafka_offset, ph.phrase_id, ph.removed_at
  FROM post_tokens p JOIN phrase_tokens ph ON len(ph.toks) > 0 AND list_has_all(p.toks, ph.toks)
),
kept AS (
  SELECT * FROM fields f
  WHERE EXISTS (SELECT 1 FROM matches m WHERE m.removed_at IS NULL
                AND m.kafka_partition = f.kafka_partition AND m.kafka_offset = f.kafka_offset)
)"""

TRACKED_POSTS_SQL = f"WITH {PHRASE_MATCH_CTES}\nSELECT kafka_partition, kafka_offset, id, text FROM kept"

POSTS_PER_PHRASE_SQL = f"""WITH {PHRASE_MATCH_CTES}
SELECT t.phrase_id, t.phrase, COUNT(m.phrase_id) AS posts
FROM track_phrases t LEFT JOIN matches m USING (phrase_id)
GROUP BY t.phrase_id, t.phrase"""

TRACKED_POST_COUNTS_SQL = f"""WITH {PHRASE_MATCH_CTES}
SELECT 'lang' AS dimension, lang AS key, COUNT(*) AS cnt FROM kept WHERE lang IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'hashtags', t, COUNT(*) FROM (SELECT unnest(hashtags) AS t FROM kept WHERE lang = 'en')
WHERE strlen(t) = length(t) GROUP BY ALL
UNION ALL
SELECT 'source', source_label, COUNT(*) FROM kept WHERE source_label IS NOT NULL GROUP BY ALL"""
