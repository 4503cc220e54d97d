"""Batch jobs over the landed posts topic.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``post_messages.parquet`` (see ``chirpstream.sources.tables``), decodes the
messages with the shared decoder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstream.functions.decode import TOPIC_POSTS_REFERENCE_CTES, decode_frame
from chirpstream.operators import accounts, counts, discovery, posts, rankings, sketches, trends
from chirpstream.plans import job
from chirpstream.sources import tables


def topic_posts(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Decoded posts of the landed topic, keyed by partition and offset."""
    return posts.decode_posts(tables.post_messages(spark, tables_dir), extra=extra)


@job
def decode_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message that is a post, as a typed row."""
    return topic_posts(spark, tables_dir)


@job
def decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages that are not posts, with the reason, for quarantine."""
    return posts.decode_rejects(tables.post_messages(spark, tables_dir))


@job
def project_fields(spark: SparkSession, tables_dir: str, required: str = "lang", others: tuple[str, ...] = ("id", "source")) -> DataFrame:
    """A required field and companions of every post; posts whose required field is null are dropped."""
    return posts.project_fields(topic_posts(spark, tables_dir), required, others)


def _posts_with_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = decode_frame(tables.post_messages(spark, tables_dir).select("value"), carry=[], with_account=True)
    return decoded.where("reason IS NULL")


@job
def client_lang_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and accounts per client application and language, to spot automation."""
    return accounts.client_lang_mix(_posts_with_account(spark, tables_dir))


@job
def hot_account_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of posts, counted hashtags and minutes of each account."""
    return accounts.account_shares(_posts_with_account(spark, tables_dir))


@job
def language_filter(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Post messages whose language code equals ``lang`` exactly (English by default)."""
    return posts.language_filter(topic_posts(spark, tables_dir), lang).select(
        *posts.TOPIC_KEYS, "id", "lang"
    )


@job
def explode_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hashtag occurrence of every post, all languages, with its position."""
    return posts.explode_hashtags(topic_posts(spark, tables_dir))


@job
def ascii_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag occurrences whose tag is all ASCII; other tags are dropped whole."""
    return posts.ascii_filter(posts.explode_hashtags(topic_posts(spark, tables_dir)))


@job
def source_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The client application's name extracted from each post's source markup."""
    return posts.source_labels(topic_posts(spark, tables_dir))


@job
def minute_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each post's minute label and, where its creation time parses, its UTC minute."""
    return posts.minute_buckets(topic_posts(spark, tables_dir))


@job
def trend_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag of an English post paired with the post's minute, no ASCII filter."""
    return posts.trend_events(topic_posts(spark, tables_dir))


@job
def lang_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post messages per language over the whole topic; redeliveries count again."""
    return counts.lang_counts(topic_posts(spark, tables_dir))


@job
def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of ASCII hashtags in English posts over the whole topic."""
    return counts.hashtag_counts(topic_posts(spark, tables_dir))


@job
def hashtag_counts_letters_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of English hashtags made only of ASCII letters."""
    return counts.hashtag_counts(topic_posts(spark, tables_dir), letters_only=True)


@job
def non_ascii_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English hashtags that the ASCII rule keeps out of the rankings, with counts."""
    return counts.non_ascii_hashtags(topic_posts(spark, tables_dir))


@job
def source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post messages per client application over the whole topic, all languages."""
    return counts.source_counts(topic_posts(spark, tables_dir))


@job
def unlabeled_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source values from which no client name can be extracted, with counts."""
    return counts.unlabeled_sources(topic_posts(spark, tables_dir))


@job
def hashtag_series(spark: SparkSession, tables_dir: str, tag: str = "AI") -> DataFrame:
    """One tag's English occurrences per minute label (sparse, labels sort as text)."""
    events = posts.trend_events(topic_posts(spark, tables_dir))
    return trends.hashtag_series(events, tag, by="minutes")


@job
def hashtag_series_by_time(spark: SparkSession, tables_dir: str, tag: str = "AI") -> DataFrame:
    """One tag's English occurrences per UTC minute, both label forms merged."""
    events = posts.trend_events(topic_posts(spark, tables_dir))
    return trends.hashtag_series(events, tag, by="minute_ts")


@job
def top_hashtag_trend(spark: SparkSession, tables_dir: str, k: int = rankings.SUMMARY_K) -> DataFrame:
    """Per-minute series of the k most used hashtags of the whole topic."""
    return trends.topic_tag_trend(topic_posts(spark, tables_dir), k=k, by="minutes")


@job
def top_hashtag_trend_by_time(spark: SparkSession, tables_dir: str, k: int = rankings.SUMMARY_K) -> DataFrame:
    """Per-UTC-minute series of the k most used hashtags of the whole topic."""
    return trends.topic_tag_trend(topic_posts(spark, tables_dir), k=k, by="minute_ts")


@job
def minute_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every English hashtag per minute label: the trend cube."""
    events = posts.trend_events(topic_posts(spark, tables_dir))
    return trends.minute_hashtag_counts(events, by="minutes")


@job
def minute_top_hashtags(spark: SparkSession, tables_dir: str, k: int = rankings.SUMMARY_K) -> DataFrame:
    """The k most used English hashtags of each UTC minute, ranked."""
    events = posts.trend_events(topic_posts(spark, tables_dir))
    return trends.minute_top_hashtags(events, k=k, by="minute_ts")


@job
def related_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags that English posts use together, to find topics and phrases worth tracking."""
    return discovery.related_hashtags(topic_posts(spark, tables_dir))


@job
def rising_hashtags(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The hashtags that grew most each day against the week before."""
    return discovery.rising_hashtags(posts.trend_events(topic_posts(spark, tables_dir)), k)


@job
def topic_rankings(spark: SparkSession, tables_dir: str, ks: dict[str, int] | None = None) -> DataFrame:
    """The three leaderboards over the topic alone, from one counting pass."""
    dims = counts.dimension_counts(topic_posts(spark, tables_dir))
    return rankings.top_k_per_dimension(dims, ks or rankings.CHART_K)


@job
def redelivered_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids the topic delivered more than once."""
    delivered = topic_posts(spark, tables_dir, extra=["arrived_at"]).where(F.col("id").isNotNull())
    return (
        delivered.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("deliveries") >= 2)
    )


@job
def dedup_lang_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts per language, redeliveries counted once.

    Rows with a null id are separate posts each.  One pass: a
    ``groupBy(lang, id)`` (partial aggregation collapses redeliveries inside
    each task before the shuffle), then one row per id, or the row count
    for the null id, summed per language.
    """
    p = topic_posts(spark, tables_dir).where(F.col("lang").isNotNull())
    per_id = p.groupBy("lang", "id").agg(F.count(F.lit(1)).alias("n"))
    posts_per_id = F.when(F.col("id").isNull(), F.col("n")).otherwise(F.lit(1))
    return per_id.groupBy("lang").agg(F.sum(posts_per_id).cast("bigint").alias("posts"))


@job
def approx_top_hashtags(spark: SparkSession, tables_dir: str, k: int = rankings.CHART_K["hashtags"]) -> DataFrame:
    """Estimated top English ASCII hashtags from one bounded-memory pass."""
    tags = posts.ascii_filter(counts.english_tags(topic_posts(spark, tables_dir)))
    return sketches.approx_top_items(tags, "hashtags", k)


@job
def approx_distinct_hashtags_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of different hashtags English posts use per minute label."""
    events = posts.trend_events(topic_posts(spark, tables_dir))
    est = sketches.approx_distinct_per_group(events, "minutes", "hashtags")
    return est.select("minutes", F.col("est").alias("est_tags"))


# Reference statements of the topic jobs in plain SQL (DuckDB dialect) over
# the ``post_messages`` table, built on the decoder's reference CTEs.  Tests
# run them and compare with the Spark jobs.  Tags keep their position in the
# post's list; ASCII means as many bytes as characters.
TOPIC_REFERENCE_CTES = TOPIC_POSTS_REFERENCE_CTES + """,
tags AS (
  SELECT kafka_partition, kafka_offset, arrived_at, id, lang, created_at, minutes,
         date_trunc('minute', created_time) AS minute_ts,
         CAST(generate_subscripts(hashtags, 1) - 1 AS INTEGER) AS pos, unnest(hashtags) AS hashtags
  FROM fields
),
events AS (SELECT * FROM tags WHERE lang = 'en' AND created_at IS NOT NULL),
en_ascii AS (SELECT hashtags FROM tags WHERE lang = 'en' AND strlen(hashtags) = length(hashtags)),
tag_counts AS (SELECT hashtags, COUNT(*) AS count FROM en_ascii GROUP BY hashtags),
top5 AS (SELECT hashtags FROM tag_counts ORDER BY count DESC, hashtags LIMIT 5),
dimension_counts AS (
  SELECT 'lang' AS dimension, lang AS key, COUNT(*) AS cnt FROM posts WHERE lang IS NOT NULL GROUP BY lang
  UNION ALL SELECT 'hashtags', hashtags, count FROM tag_counts
  UNION ALL SELECT 'source', source_label, COUNT(*) FROM fields WHERE source_label IS NOT NULL GROUP BY source_label
)"""


def _with(select: str) -> str:
    return f"WITH {TOPIC_REFERENCE_CTES}\n{select}"


DECODED_POSTS_SQL = _with(
    "SELECT kafka_partition, kafka_offset, id, text, lang, source, created_at, hashtags FROM posts"
)
REJECTED_MESSAGES_SQL = _with(
    "SELECT kafka_partition, kafka_offset, reason, value FROM checked WHERE reason IS NOT NULL"
)
POSTS_WITH_LANG_SQL = _with(
    "SELECT kafka_partition, kafka_offset, lang, id, source FROM posts WHERE lang IS NOT NULL"
)
ENGLISH_POSTS_SQL = _with("SELECT kafka_partition, kafka_offset, id, lang FROM posts WHERE lang = 'en'")
TAG_OCCURRENCES_SQL = _with("SELECT kafka_partition, kafka_offset, pos, id, hashtags FROM tags")
ASCII_TAG_OCCURRENCES_SQL = _with(
    "SELECT kafka_partition, kafka_offset, pos, id, hashtags FROM tags WHERE strlen(hashtags) = length(hashtags)"
)
CLIENT_LABELS_SQL = _with("SELECT kafka_partition, kafka_offset, id, source_label FROM fields")
MINUTE_BUCKETS_SQL = _with(
    "SELECT kafka_partition, kafka_offset, id, minutes, date_trunc('minute', created_time) AS minute_ts FROM fields"
)
TREND_EVENTS_SQL = _with("SELECT kafka_partition, kafka_offset, pos, minutes, minute_ts, hashtags FROM events")
LANG_COUNTS_SQL = _with("SELECT lang, COUNT(*) AS count FROM posts WHERE lang IS NOT NULL GROUP BY lang")
ENGLISH_ASCII_TAG_COUNTS_SQL = _with("SELECT hashtags, count FROM tag_counts")
ENGLISH_LETTER_TAG_COUNTS_SQL = _with(
    "SELECT hashtags, COUNT(*) AS count FROM tags WHERE lang = 'en' AND regexp_full_match(hashtags, '[A-Za-z]+') "
    "GROUP BY hashtags"
)
ENGLISH_NON_ASCII_TAG_COUNTS_SQL = _with(
    "SELECT hashtags, COUNT(*) AS count FROM tags WHERE lang = 'en' AND strlen(hashtags) <> length(hashtags) "
    "GROUP BY hashtags"
)
CLIENT_COUNTS_SQL = _with(
    "SELECT source_label AS source, COUNT(*) AS count FROM fields WHERE source_label IS NOT NULL GROUP BY 1"
)
UNLABELED_SOURCES_SQL = _with(
    "SELECT source, COUNT(*) AS count FROM fields WHERE source IS NOT NULL AND source_label IS NULL GROUP BY source"
)
AI_SERIES_SQL = _with("SELECT minutes, COUNT(*) AS cnt FROM events WHERE hashtags = 'AI' GROUP BY minutes")
AI_SERIES_BY_TIME_SQL = _with(
    "SELECT minute_ts, COUNT(*) AS cnt FROM events WHERE hashtags = 'AI' AND minute_ts IS NOT NULL GROUP BY minute_ts"
)
TOP5_TAG_TREND_SQL = _with(
    "SELECT hashtags, minutes, COUNT(*) AS cnt FROM events JOIN top5 USING (hashtags) GROUP BY hashtags, minutes"
)
TOP5_TAG_TREND_BY_TIME_SQL = _with(
    "SELECT hashtags, minute_ts, COUNT(*) AS cnt FROM events JOIN top5 USING (hashtags) "
    "WHERE minute_ts IS NOT NULL GROUP BY hashtags, minute_ts"
)
MINUTE_TAG_COUNTS_SQL = _with("SELECT minutes, hashtags, COUNT(*) AS cnt FROM events GROUP BY minutes, hashtags")
MINUTE_TOP5_TAGS_SQL = _with(
    """SELECT minute_ts, CAST(rnk AS INTEGER) AS rank, hashtags, cnt FROM (
  SELECT minute_ts, hashtags, cnt,
         ROW_NUMBER() OVER (PARTITION BY minute_ts ORDER BY cnt DESC, hashtags) AS rnk
  FROM (SELECT minute_ts, hashtags, COUNT(*) AS cnt FROM events WHERE minute_ts IS NOT NULL GROUP BY ALL)
) WHERE rnk <= 5"""
)
TAGS_USED_TOGETHER_SQL = f"""WITH {TOPIC_REFERENCE_CTES},
used AS (SELECT DISTINCT kafka_partition, kafka_offset, hashtags AS tag FROM tags WHERE lang = 'en'),
counted AS (SELECT *, COUNT(*) OVER (PARTITION BY tag) AS posts FROM used)
SELECT a.tag AS tag_a, b.tag AS tag_b, COUNT(*) AS posts, COUNT(*) / (MAX(a.posts) + MAX(b.posts) - COUNT(*)) AS similarity
FROM counted a JOIN counted b USING (kafka_partition, kafka_offset) WHERE a.tag < b.tag
GROUP BY a.tag, b.tag"""
TOP20_RISING_TAGS_SQL = f"""WITH {TOPIC_REFERENCE_CTES},
daily AS (
  SELECT CAST(minute_ts AS DATE) AS day, hashtags, COUNT(*) AS cnt FROM events WHERE minute_ts IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT d.day, d.hashtags, d.cnt, CAST(COALESCE(SUM(p.cnt), 0) AS BIGINT) AS prior_cnt
  FROM daily d LEFT JOIN daily p ON p.hashtags = d.hashtags AND p.day BETWEEN d.day - 7 AND d.day - 1
  GROUP BY ALL
)
SELECT day, hashtags,
       CAST(ROW_NUMBER() OVER (PARTITION BY day ORDER BY growth DESC, cnt DESC, hashtags) AS INTEGER) AS rank,
       cnt, prior_cnt, growth
FROM (SELECT *, 7 * (cnt + 1) / (prior_cnt + 7) AS growth FROM compared)
QUALIFY rank <= 20"""
TOPIC_RANKINGS_SQL = _with(
    """SELECT dimension, key, CAST(rnk AS INTEGER) AS rank, cnt FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY cnt DESC, key) AS rnk FROM dimension_counts
) WHERE rnk <= CASE dimension WHEN 'hashtags' THEN 20 ELSE 10 END"""
)
REDELIVERED_POSTS_SQL = _with(
    """SELECT id, COUNT(*) AS deliveries, MIN(arrived_at) AS first_arrived_at, MAX(arrived_at) AS last_arrived_at
FROM posts WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) >= 2"""
)
DISTINCT_POSTS_PER_LANG_SQL = _with(
    """SELECT lang, COUNT(DISTINCT id) + COUNT(*) FILTER (WHERE id IS NULL) AS posts
FROM posts WHERE lang IS NOT NULL GROUP BY lang"""
)
