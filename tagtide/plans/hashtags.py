"""Query plans for hashtag counts, time profiles and summaries."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.analyses import hashtags, summaries
from tagtide.jobs import lists
from tagtide.operators import ranking, tokens
from tagtide.operators.counts import count_by, sum_by
from tagtide.operators.posts import filter_valid_time
from tagtide.plans.defaults import HASHTAG
from tagtide.plans.sql import POSTS, top_k_sql, slot_counts_sql
from tagtide.sources.tables import Tables
from tagtide.storage.scratch import new_scratch_path


def _load_hashtag_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return tokens.hashtag_occurrences(tables.posts(), tables.stop_list())


def count_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences per hashtag."""
    return count_by(_load_hashtag_occurrences(spark, folder), "hashtag")


COUNT_HASHTAGS_SQL = f"{POSTS} SELECT hashtag, count(*) AS n FROM tags GROUP BY ALL"


def top_one(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent hashtag, or an empty DataFrame if there are no hashtags."""
    return ranking.sort_by_count(count_hashtags(spark, folder), "hashtag").limit(1)


TOP_ONE_SQL = f"{COUNT_HASHTAGS_SQL} ORDER BY n DESC, hashtag LIMIT 1"


def _top_hashtags_per_batch(uses: DataFrame) -> DataFrame:
    return ranking.top_k_per(
        count_by(uses, "batch", "hashtag"), ["batch"], "hashtag", 10
    )


def top_k_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 hashtags per batch."""
    return _top_hashtags_per_batch(_load_hashtag_occurrences(spark, folder))


_BATCH_CHARTS = top_k_sql(
    "SELECT batch, hashtag, count(*) AS n FROM tags GROUP BY ALL",
    "hashtag",
    10,
    per="batch",
)

TOP_K_PER_BATCH_SQL = POSTS + _BATCH_CHARTS


def restrict_to_top_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the occurrences of each batch's top 10 hashtags."""
    occurrences = _load_hashtag_occurrences(spark, folder).select(
        "batch", "hashtag", "id"
    )
    return ranking.restrict_to_top_keys(
        occurrences, _top_hashtags_per_batch(occurrences), "batch", "hashtag"
    )


RESTRICT_TO_TOP_KEYS_SQL = f"""{POSTS}
SELECT batch, hashtag, id FROM tags JOIN ({_BATCH_CHARTS}) USING (batch, hashtag)"""


def filter_key_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the occurrences that exactly match the target hashtag."""
    tables = Tables(spark, folder)
    occurrences = hashtags.get_hashtag_occurrences(
        tables.posts(), tables.stop_list(), HASHTAG
    )
    return occurrences.select("hashtag", "id", "created_at")


FILTER_KEY_EQUALS_SQL = f"""{POSTS}
SELECT hashtag, id, created_at FROM tags WHERE hashtag = '{HASHTAG}'"""


def count_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences per batch, hashtag, day label and local hour."""
    tables = Tables(spark, folder)
    return hashtags.hourly_counts(tables.posts(), tables.stop_list())


COUNT_BY_HOUR_SQL = f"""{POSTS}
SELECT batch, hashtag, day_label, hour(local_ts)::INT AS hour, count(*) AS n
FROM dated_tags GROUP BY ALL"""


def count_by_day_label(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences per batch, hashtag and day label."""
    return sum_by(count_by_hour(spark, folder), "batch", "hashtag", "day_label")


COUNT_BY_DAY_LABEL_SQL = f"""{POSTS}
SELECT batch, hashtag, day_label, count(*) AS n FROM dated_tags GROUP BY ALL"""


def hour_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Return a zero-filled array of 24 hourly counts per batch, hashtag and day label."""
    return hashtags.hour_vectors(count_by_hour(spark, folder))


HOUR_VECTOR_SQL = f"""{POSTS}
SELECT batch, hashtag, day_label, {slot_counts_sql("hour(local_ts)", 24)} AS hours
FROM dated_tags GROUP BY batch, hashtag, day_label"""


def hashtag_time_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each hashtag's counts at the hour, day label, batch and total levels."""
    tables = Tables(spark, folder)
    return hashtags.time_rollup(tables.posts(), tables.stop_list())


HASHTAG_TIME_ROLLUP_SQL = f"""
SELECT CASE WHEN batch IS NULL THEN 'total' WHEN day_label IS NULL THEN 'batch'
            WHEN hour IS NULL THEN 'day' ELSE 'hour' END AS level,
       hashtag, batch, day_label, hour, sum(n)::BIGINT AS n
FROM ({COUNT_BY_HOUR_SQL}) GROUP BY hashtag, ROLLUP (batch, day_label, hour)"""


def hashtag_minute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of the top 10 hashtags by minute of day and minute of hour."""
    tables = Tables(spark, folder)
    return hashtags.minute_profile(tables.posts(), tables.stop_list())


HASHTAG_MINUTE_PROFILE_SQL = f"""{POSTS},
chart AS (SELECT hashtag FROM dated_tags GROUP BY hashtag ORDER BY count(*) DESC, hashtag LIMIT 10)
SELECT hashtag, count(*) AS n,
       {slot_counts_sql("hour(local_ts) * 60 + minute(local_ts)", 1440)} AS by_minute_of_day,
       {slot_counts_sql("minute(local_ts)", 60)} AS by_minute_of_hour
FROM dated_tags JOIN chart USING (hashtag) GROUP BY hashtag"""


def sort_by_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Write and reload occurrences as Parquet, sorted by hashtag so lookups skip most files."""
    tables = Tables(spark, folder)
    index = hashtags.occurrence_index(tables.posts(), tables.stop_list())
    path = new_scratch_path(spark, "hashtag-index").path
    index.write.parquet(path)
    return spark.read.schema(index.schema).parquet(path)


SORT_BY_HASHTAG_SQL = f"""{POSTS}
SELECT row_number() OVER (ORDER BY hashtag, ts, id NULLS LAST) AS position, hashtag, ts, id
FROM dated_tags"""


def first_post_per_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest post for each hashtag."""
    tables = Tables(spark, folder)
    occurrences = tokens.hashtag_occurrences(
        filter_valid_time(tables.posts()), tables.stop_list(), once=True
    )
    return hashtags.get_first_occurrences(occurrences)


FIRST_POST_PER_HASHTAG_SQL = f"""{POSTS}
SELECT hashtag, ts, id, user_id, text FROM dated_tags
QUALIFY row_number() OVER (
    PARTITION BY hashtag ORDER BY ts, id NULLS LAST, user_id NULLS LAST, text) = 1"""


def first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest post with the target hashtag, or an empty DataFrame if none matches."""
    tables = Tables(spark, folder)
    return hashtags.get_first_occurrences(
        hashtags.get_hashtag_occurrences(
            filter_valid_time(tables.posts()), tables.stop_list(), HASHTAG
        )
    )


FIRST_MATCH_SQL = (
    f"SELECT * FROM ({FIRST_POST_PER_HASHTAG_SQL}) WHERE hashtag = '{HASHTAG}'"
)


def hashtag_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the top 20 words in posts with the target hashtag."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "reports").path
    return lists.hashtag_top_words(
        tables.posts(), tables.stop_list(), HASHTAG, output_path
    )


HASHTAG_TOP_WORDS_SQL = f"""{POSTS},
counts AS (
    SELECT word, count(*) AS n FROM all_words
    WHERE row_no IN (SELECT row_no FROM tags WHERE hashtag = '{HASHTAG}') GROUP BY ALL)
{top_k_sql("FROM counts", "word", 20)}"""


def top_words_if_hashtag_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top 20 words across all posts, but only if the target hashtag occurs."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "reports").path
    return lists.top_words_if_hashtag_seen(
        tables.posts(), tables.stop_list(), HASHTAG, output_path
    )


TOP_WORDS_IF_HASHTAG_SEEN_SQL = f"""{POSTS},
counts AS (
    SELECT word, count(*) AS n FROM all_words
    WHERE EXISTS (FROM tags WHERE hashtag = '{HASHTAG}') GROUP BY ALL)
{top_k_sql("FROM counts", "word", 20)}"""


def top_words_per_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 words in each hashtag's posts."""
    tables = Tables(spark, folder)
    return hashtags.top_words_per_hashtag(tables.posts(), tables.stop_list())


TOP_WORDS_PER_HASHTAG_SQL = f"""{POSTS},
counts AS (
    SELECT hashtag, word, count(*) AS n
    FROM (SELECT DISTINCT row_no, hashtag FROM tags) JOIN words USING (row_no) GROUP BY ALL)
{top_k_sql("FROM counts", "word", 20, per="hashtag")}"""


def daily_rank_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily top 10 hashtags with prior-day rank and consecutive days in the top 10."""
    tables = Tables(spark, folder)
    return hashtags.daily_rank_moves(tables.posts(), tables.stop_list())


DAILY_RANK_MOVES_SQL = f"""{POSTS},
daily AS (
    SELECT *, row_number() OVER (PARTITION BY post_date ORDER BY n DESC, hashtag) AS rank
    FROM (SELECT ts::DATE AS post_date, hashtag, count(*) AS n FROM dated_tags GROUP BY ALL)),
chart AS (
    SELECT this.*, prior.rank AS rank_before,
           max(if(prior.rank <= 10, NULL, this.post_date))
               OVER (PARTITION BY this.hashtag ORDER BY this.post_date) AS entered
    FROM daily AS this LEFT JOIN daily AS prior
      ON prior.hashtag = this.hashtag AND prior.post_date = this.post_date - 1
    WHERE this.rank <= 10)
SELECT post_date, hashtag, n, rank::INT AS rank, rank_before,
       (post_date - entered + 1)::INT AS streak
FROM chart"""


def hashtag_author_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each hashtag's volume comes from its top author or from reposts."""
    tables = Tables(spark, folder)
    return hashtags.author_concentration(tables.posts(), tables.stop_list())


HASHTAG_AUTHOR_CONCENTRATION_SQL = f"""{POSTS},
authors AS (
    SELECT hashtag, user_id, count(DISTINCT row_no) AS n,
           count(DISTINCT row_no) FILTER (starts_with(text, 'RT @')) AS reposts
    FROM tags WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT hashtag, sum(n)::BIGINT AS n_posts, count(*) AS n_authors, sum(reposts)::BIGINT AS n_reposts,
       first(user_id ORDER BY n DESC, user_id) AS top_user_id, max(n) / sum(n) AS top_share
FROM authors GROUP BY hashtag"""


def hashtag_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Count hashtags after normalizing case and punctuation variants."""
    tables = Tables(spark, folder)
    return hashtags.merge_spelling_variants(tables.posts(), tables.stop_list())


HASHTAG_SPELLINGS_SQL = rf"""
SELECT lower(coalesce(nullif(regexp_extract(hashtag, '^#[\pL\pM\p{{Nd}}_]+'), ''),
                      hashtag)) AS stem,
       sum(counts.n)::BIGINT AS n, count(*) AS n_spellings,
       first(hashtag ORDER BY counts.n DESC, hashtag) AS top_spelling, max(counts.n) AS top_n
FROM ({COUNT_HASHTAGS_SQL}) AS counts GROUP BY stem"""


def typical_post_per_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most representative post per batch and hashtag."""
    tables = Tables(spark, folder)
    return summaries.find_representative_posts(tables.posts(), tables.stop_list())


TYPICAL_POST_PER_HASHTAG_SQL = f"""{POSTS},
counts AS (SELECT text, word, count(DISTINCT piece_no) AS n FROM words GROUP BY ALL),
weights AS (
    SELECT *, n * ln(1 + (SELECT count(DISTINCT text) FROM counts)
                         / count(*) OVER (PARTITION BY word)) AS raw
    FROM counts),
vectors AS (SELECT *, raw / sqrt(sum(raw * raw) OVER (PARTITION BY text)) AS x FROM weights),
entries AS (FROM (SELECT DISTINCT batch, hashtag, text FROM tags) JOIN vectors USING (text)),
sums AS (SELECT batch, hashtag, word, sum(x) AS total FROM entries GROUP BY ALL),
centres AS (
    SELECT *, total / sqrt(sum(total * total) OVER (PARTITION BY batch, hashtag)) AS y FROM sums),
scores AS (
    SELECT batch, hashtag, text, sum(x * y) AS cosine,
           max(sum(x * y)) OVER (PARTITION BY batch, hashtag) AS best
    FROM entries JOIN centres USING (batch, hashtag, word) GROUP BY batch, hashtag, text)
SELECT batch, hashtag, count(*) AS n_texts, min(text) FILTER (best - cosine <= 1e-9) AS text,
       max(cosine) AS score
FROM scores GROUP BY batch, hashtag"""
