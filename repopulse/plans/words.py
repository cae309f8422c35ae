"""Description word statistics over ``repo_sightings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repopulse.operators import words
from repopulse.sources.tables import sightings as read_sightings

# The dashboard's description pick per (batch, language, repository) and its word pieces.
PICKED_WORDS_CTE = """
WITH s AS (SELECT DISTINCT * FROM repo_sightings),
picked AS (
  SELECT batch_id, language,
         CASE WHEN count(*) > 1 THEN regexp_replace(arg_max(description, seq), '[^a-zA-Z ]', '', 'g')
              ELSE arg_max(description, seq) END AS d
  FROM s WHERE description IS NOT NULL AND description <> 'None'
  GROUP BY batch_id, language, repository),
pieces AS (SELECT batch_id, language, unnest(string_split(d, ' ')) AS word FROM picked),
counts AS (SELECT language, word, count(*) AS word_count FROM pieces GROUP BY ALL)
"""

# Each repository's latest usable description.
LATEST_DESCRIPTIONS_CTE = """
WITH latest AS (
  SELECT language, repository, arg_max(description, seq) AS d FROM repo_sightings
  WHERE description IS NOT NULL AND description <> 'None' GROUP BY ALL)
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per language counted as the dashboard does."""
    return words.word_counts(read_sightings(spark, data_dir))


WORD_COUNTS_SQL = PICKED_WORDS_CTE + "SELECT * FROM counts"


def word_counts_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative word counts after each batch, for the words that batch contributed to."""
    return words.word_counts_by_batch(read_sightings(spark, data_dir))


WORD_COUNTS_BY_BATCH_SQL = PICKED_WORDS_CTE + """,
per_batch AS (SELECT batch_id, language, word, count(*) AS c FROM pieces GROUP BY ALL)
SELECT batch_id, language, word,
       CAST(sum(c) OVER (PARTITION BY language, word ORDER BY batch_id) AS BIGINT) AS word_count
FROM per_batch
"""


def word_counts_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each repository's latest description, cleaned, empty pieces dropped."""
    return words.word_counts_latest(read_sightings(spark, data_dir))


WORD_COUNTS_LATEST_SQL = LATEST_DESCRIPTIONS_CTE + """
SELECT language, word, count(*) AS word_count
FROM (SELECT language, unnest(string_split(regexp_replace(d, '[^a-zA-Z ]', '', 'g'), ' ')) AS word
      FROM latest)
WHERE word <> '' GROUP BY ALL
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ``k`` words per language by count, ties by word (code point order)."""
    return words.top_words(words.word_counts(read_sightings(spark, data_dir)))


TOP_WORDS_SQL = PICKED_WORDS_CTE + """
SELECT language, CAST(rank AS INTEGER) AS rank, word, word_count FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY word_count DESC, word) AS rank
  FROM counts)
WHERE rank <= 11
"""


def sorted_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All languages' word counts with their place in one list by descending count."""
    return words.sorted_word_counts(words.word_counts(read_sightings(spark, data_dir)))


SORTED_WORD_COUNTS_SQL = PICKED_WORDS_CTE + """
SELECT language, word, word_count,
       row_number() OVER (ORDER BY word_count DESC, language, word) AS position
FROM counts
"""


def preview_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rows of the sorted word counts, as the console preview prints them."""
    return words.preview_word_counts(words.word_counts(read_sightings(spark, data_dir)))


PREVIEW_WORD_COUNTS_SQL = PICKED_WORDS_CTE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY word_count DESC, language, word) AS position,
         language, word, word_count FROM counts)
WHERE position <= 50
"""


def word_repo_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """In how many repositories of a language each cleaned word occurs."""
    return words.word_repo_frequency(read_sightings(spark, data_dir))


WORD_REPO_FREQUENCY_SQL = """
SELECT language, word, count(DISTINCT repository) AS repos
FROM (SELECT language, repository,
             unnest(string_split(regexp_replace(description, '[^a-zA-Z ]', '', 'g'), ' ')) AS word
      FROM repo_sightings WHERE description IS NOT NULL AND description <> 'None')
WHERE word <> '' GROUP BY ALL
"""


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacent word pairs in each repository's latest cleaned description."""
    return words.bigram_counts(read_sightings(spark, data_dir))


BIGRAM_COUNTS_SQL = LATEST_DESCRIPTIONS_CTE + """,
w AS (SELECT language,
             list_filter(string_split(regexp_replace(d, '[^a-zA-Z ]', '', 'g'), ' '),
                         lambda x: x <> '') AS w FROM latest),
p AS (SELECT language, w, unnest(range(1, len(w))) AS i FROM w WHERE len(w) >= 2)
SELECT language, w[i] AS first, w[i + 1] AS second, count(*) AS pairs FROM p GROUP BY ALL
"""


def word_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language and arrival hour, the ``k`` words whose dashboard count rose most."""
    return words.word_trends(read_sightings(spark, data_dir))


WORD_TRENDS_SQL = """
WITH s AS (SELECT DISTINCT * FROM repo_sightings),
picked AS (
  SELECT batch_id, language,
         CASE WHEN count(*) > 1 THEN regexp_replace(arg_max(description, seq), '[^a-zA-Z ]', '', 'g')
              ELSE arg_max(description, seq) END AS d
  FROM s WHERE description IS NOT NULL AND description <> 'None'
  GROUP BY batch_id, language, repository),
pieces AS (SELECT date_trunc('hour', TIMESTAMP '2026-03-02 00:00:00' + to_minutes(batch_id)) AS hour,
                  language, unnest(string_split(d, ' ')) AS word FROM picked),
hourly AS (SELECT hour, language, word, count(*) AS word_count FROM pieces GROUP BY ALL),
rises AS (SELECT c.hour, c.language, c.word, c.word_count,
                 coalesce(p.word_count, 0) AS previous_count,
                 c.word_count - coalesce(p.word_count, 0) AS rise
          FROM hourly c LEFT JOIN hourly p
            ON p.language = c.language AND p.word = c.word AND p.hour + INTERVAL 1 HOUR = c.hour)
SELECT hour, language, CAST(rank AS INTEGER) AS rank, word, word_count, previous_count, rise
FROM (SELECT *, row_number() OVER (PARTITION BY hour, language ORDER BY rise DESC, word) AS rank
      FROM rises)
WHERE rank <= 5
"""


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven words of the latest descriptions that most set each language apart."""
    return words.distinctive_words(words.word_counts_latest(read_sightings(spark, data_dir)))


DISTINCTIVE_WORDS_SQL = """
WITH w AS ({counts}),
x AS (SELECT *, CAST(word_count AS DOUBLE) AS a,
             CAST(sum(word_count) OVER (PARTITION BY word) - word_count AS DOUBLE) AS b,
             CAST(sum(word_count) OVER (PARTITION BY language) AS DOUBLE) AS c,
             CAST(sum(word_count) OVER () AS DOUBLE) AS t FROM w),
s AS (SELECT *, 2 * (a * ln(a / (c * (a + b) / t))
                     + CASE WHEN b > 0 THEN b * ln(b / ((t - c) * (a + b) / t)) ELSE 0 END) AS score
      FROM x WHERE t > c AND a * (t - c) > b * c)
SELECT language, CAST(rank AS INTEGER) AS rank, word, word_count, score FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY round(score, 9) DESC, word) AS rank FROM s)
WHERE rank <= 11
""".format(counts=WORD_COUNTS_LATEST_SQL)


def top_word_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repositories that most of each top word's count comes from."""
    return words.top_word_sources(read_sightings(spark, data_dir))


TOP_WORD_SOURCES_SQL = """
WITH s AS (SELECT DISTINCT * FROM repo_sightings),
p AS (SELECT language, repository, string_split(CASE WHEN count(*) > 1
             THEN regexp_replace(arg_max(description, seq), '[^a-zA-Z ]', '', 'g')
             ELSE arg_max(description, seq) END, ' ') AS pieces
      FROM s WHERE description <> 'None' GROUP BY batch_id, language, repository),
c AS (SELECT language, word, repository, count(*) AS repo_count
      FROM (SELECT language, repository, unnest(pieces) AS word FROM p) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY language, word
                                   ORDER BY repo_count DESC, repository) AS source_rank
      FROM c JOIN ({top}) AS t USING (language, word))
SELECT language, rank, word, CAST(source_rank AS INTEGER) AS source_rank, repository, repo_count,
       repo_count / word_count AS share
FROM r WHERE source_rank <= 10
""".format(top=TOP_WORDS_SQL)
