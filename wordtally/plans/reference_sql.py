"""Reference SQL (DuckDB dialect) stating what the headline jobs return.

Each constant is a complete query over tables registered under their own
names (``headlines``, ``stop_entries``, ...).  The test-suite runs it next
to the Spark job and compares the rows.  The shared prelude spells out the
data rules once: one row per post_id, full Unicode folding (DuckDB's
``lower`` maps the dotted capital I to a plain ``i``, so the combining dot
that Unicode adds is spelled out), tokens as maximal runs of ASCII letters,
and stop entries matched byte for byte.
"""

from __future__ import annotations


def headline_prelude(stop_list: str = "extended") -> str:
    """CTEs ``posts``, ``tokens`` (with ``position``), ``stop`` and ``kept``."""
    return f"""
WITH posts AS (
  SELECT post_id, any_value(news_date) AS news_date, any_value(headline) AS headline,
         any_value(source_host) AS source_host, any_value(fetched_at) AS fetched_at
  FROM headlines GROUP BY post_id),
toklists AS (
  SELECT post_id, news_date, source_host, fetched_at,
         regexp_extract_all(lower(replace(replace(headline, chr(304), 'i' || chr(775)),
                                          chr(8490), 'k')), '[A-Za-z]+') AS toks
  FROM posts),
tokens AS (
  SELECT post_id, news_date, source_host, fetched_at,
         CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS word
  FROM toklists),
stop AS (SELECT DISTINCT entry AS word FROM stop_entries WHERE list_name = '{stop_list}'),
kept AS (SELECT * FROM tokens WHERE word NOT IN (SELECT word FROM stop)),
counts AS (SELECT word, count(*) AS cnt FROM kept GROUP BY word),
ycounts AS (SELECT year(news_date) AS year, word, count(*) AS cnt FROM kept
            WHERE news_date IS NOT NULL GROUP BY 1, 2)
"""


TOKENIZE_HEADLINES_SQL = headline_prelude() + "SELECT post_id, position, word FROM tokens"

STOP_WORD_FILTER_SQL = headline_prelude() + "SELECT post_id, position, word FROM kept"

CASE_FOLD_SQL = headline_prelude() + """
SELECT post_id, lower(replace(replace(headline, chr(304), 'i' || chr(775)), chr(8490), 'k')) AS folded
FROM posts WHERE headline IS NOT NULL"""

SCRUB_LETTERS_SQL = headline_prelude() + """
SELECT post_id, regexp_replace(headline, '[^A-Za-z ]', ' ', 'g') AS scrubbed
FROM posts WHERE headline IS NOT NULL"""

STOP_LIST_LOAD_SQL = """
SELECT DISTINCT entry AS word FROM stop_entries WHERE list_name IN ('extended', 'custom_news')"""

YEAR_RANGE_FILTER_SQL = headline_prelude() + """
SELECT post_id, CAST(year(news_date) AS INTEGER) AS year FROM posts
WHERE year(news_date) BETWEEN 2010 AND 2014"""

WORD_COUNTS_SQL = headline_prelude() + "SELECT word, cnt FROM counts"

YEAR_WORD_COUNTS_SQL = headline_prelude() + "SELECT CAST(year AS INTEGER) AS year, word, cnt FROM ycounts"

KEPT_TOKEN_TOTAL_SQL = headline_prelude() + "SELECT count(*) AS n FROM kept"

ROLLUP_YEARS_TO_TOTAL_SQL = headline_prelude() + """
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM ycounts GROUP BY word"""

WORDS_BY_FREQUENCY_SQL = headline_prelude() + """
SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rank, word, cnt FROM counts"""

TOP_WORDS_OVERALL_SQL = headline_prelude() + """
SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rank, word, cnt FROM counts
QUALIFY rank <= 100"""

TOP_WORDS_BY_YEAR_SQL = headline_prelude() + """
SELECT CAST(year AS INTEGER) AS year,
       row_number() OVER (PARTITION BY year ORDER BY cnt DESC, word) AS rank, word, cnt
FROM ycounts QUALIFY rank <= 100"""

TOP_K_WORDS_SQL = headline_prelude("basic") + """
SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rank, word, cnt FROM counts
QUALIFY rank <= 1000"""

TOP_WORDS_DEFAULT_SETTINGS_SQL = """
WITH posts AS (SELECT post_id, any_value(headline) AS headline FROM headlines GROUP BY post_id),
tokens AS (SELECT unnest(regexp_extract_all(headline, '[A-Za-z]+')) AS word FROM posts),
counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
SELECT row_number() OVER (ORDER BY cnt DESC, word COLLATE "C") AS rank, word, cnt FROM counts
QUALIFY rank <= 100"""

WORD_COUNTS_DEFAULT_SQL = """
WITH posts AS (SELECT post_id, any_value(headline) AS headline FROM headlines GROUP BY post_id),
tokens AS (SELECT unnest(regexp_extract_all(headline, '[A-Za-z]+')) AS word FROM posts)
SELECT word, count(*) AS cnt FROM tokens GROUP BY word"""

TOP_WORDS_WITH_TIES_SQL = headline_prelude() + """,
cut AS (SELECT min(cnt) AS c FROM (SELECT cnt FROM counts ORDER BY cnt DESC, word LIMIT 100))
SELECT CAST(rank() OVER (ORDER BY cnt DESC) AS BIGINT) AS rank, word, cnt
FROM counts WHERE cnt >= (SELECT c FROM cut)"""

TOP_WORDS_CASE_VARIANTS_SQL = """
WITH posts AS (SELECT post_id, any_value(headline) AS headline FROM headlines GROUP BY post_id),
tokens AS (SELECT unnest(regexp_extract_all(headline, '[A-Za-z]+')) AS word FROM posts)
SELECT lower(word) AS word, count(DISTINCT word) AS forms, count(*) AS cnt
FROM tokens GROUP BY lower(word) HAVING count(DISTINCT word) >= 2"""

REPORT_LINES_OVERALL_SQL = headline_prelude() + """
SELECT rank, concat(rank, ':', word, ',', cnt) AS value FROM (
  SELECT row_number() OVER (ORDER BY cnt DESC, word) AS rank, word, cnt FROM counts
  QUALIFY rank <= 100)"""

REPORT_FILES_BY_YEAR_SQL = headline_prelude() + """
SELECT year, rank, concat(rank, ':', word, ',', cnt) AS value FROM (
  SELECT CAST(year AS INTEGER) AS year,
         row_number() OVER (PARTITION BY year ORDER BY cnt DESC, word) AS rank, word, cnt
  FROM ycounts QUALIFY rank <= 100)"""


# -- post hygiene ----------------------------------------------------------

POSTS_CTE = """
WITH posts AS (
  SELECT post_id, any_value(news_date) AS news_date, any_value(headline) AS headline,
         any_value(source_host) AS source_host, any_value(fetched_at) AS fetched_at
  FROM headlines GROUP BY post_id)
"""

HEADLINE_DEDUP_SQL = POSTS_CTE + """
SELECT post_id, news_date, headline, source_host, timezone('UTC', fetched_at) AS fetched_at FROM posts"""

HEADLINE_QUARANTINE_SQL = POSTS_CTE + """
SELECT post_id, reason FROM (
  SELECT post_id, CASE
    WHEN news_date IS NULL THEN 'no_date'
    WHEN headline IS NULL OR regexp_matches(headline, '^\\s*$') THEN 'no_text'
    WHEN epoch_us(fetched_at) < datediff('day', DATE '1970-01-01', news_date) * 86400000000
      THEN 'fetched_before_day' END AS reason
  FROM posts) WHERE reason IS NOT NULL"""

DUPLICATE_POSTS_REPORT_SQL = """
SELECT post_id, count(*) AS copies FROM headlines GROUP BY post_id HAVING count(*) >= 2"""

REPOST_GROUPS_SQL = POSTS_CTE + """
SELECT headline, count(*) AS posts, min(news_date) AS first_date, max(news_date) AS last_date
FROM posts WHERE headline IS NOT NULL AND headline <> ''
GROUP BY headline HAVING count(*) >= 2"""

LATE_ROWS_REPORT_SQL = POSTS_CTE + """
SELECT news_date, count(*) AS posts,
  count(*) FILTER (WHERE epoch_us(fetched_at) >=
                   (datediff('day', DATE '1970-01-01', news_date) + 3) * 86400000000) AS late_posts,
  count(*) FILTER (WHERE epoch_us(fetched_at) <
                   datediff('day', DATE '1970-01-01', news_date) * 86400000000) AS early_posts
FROM posts WHERE news_date IS NOT NULL GROUP BY news_date"""

HOST_SHARE_REPORT_SQL = POSTS_CTE + """,
hosts AS (SELECT regexp_replace(lower(source_host), '^www\\.', '') AS host, count(*) AS posts
          FROM posts WHERE source_host IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY posts DESC, host) AS rank, host, posts,
       posts / (SELECT sum(posts) FROM hosts) AS share
FROM hosts QUALIFY rank <= 20"""

DAILY_POST_COUNTS_SQL = POSTS_CTE + """,
days AS (SELECT CAST(d AS DATE) AS news_date
         FROM generate_series(DATE '2008-06-08', DATE '2016-07-01', INTERVAL 1 DAY) t(d))
SELECT days.news_date, count(posts.post_id) AS posts
FROM days LEFT JOIN posts ON posts.news_date = days.news_date GROUP BY days.news_date"""

DATED_LINES_EXPORT_SQL = POSTS_CTE + """
SELECT post_id, CAST(year(news_date) AS INTEGER) AS year,
       strftime(news_date, '%Y/%m/%d') || ' ' || regexp_replace(headline, '\\r\\n|\\r|\\n', ' ', 'g') AS line
FROM posts WHERE news_date IS NOT NULL AND headline IS NOT NULL"""


# -- count shards ----------------------------------------------------------

EFFECTIVE_SHARDS_CTE = """
WITH latest AS (SELECT shard, max(written_at) AS written_at FROM count_shards GROUP BY shard),
eff AS (SELECT DISTINCT c.shard, c.written_at, c.case_sensitive, c.year, c.word, c.cnt
        FROM count_shards c JOIN latest l ON c.shard = l.shard AND c.written_at = l.written_at)
"""

MERGE_COUNT_SHARDS_SQL = EFFECTIVE_SHARDS_CTE + """
SELECT year, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM eff GROUP BY year, word"""

SHARD_DELIVERY_UPSERT_SQL = EFFECTIVE_SHARDS_CTE + """
SELECT shard, year, word, timezone('UTC', written_at) AS written_at, cnt FROM eff"""

TOP_WORDS_FROM_COUNT_SHARDS_SQL = EFFECTIVE_SHARDS_CTE + """,
merged AS (SELECT year, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM eff
           WHERE NOT case_sensitive AND year IS NOT NULL GROUP BY year, word)
SELECT year, row_number() OVER (PARTITION BY year ORDER BY cnt DESC, word) AS rank, word, cnt
FROM merged QUALIFY rank <= 100"""


# -- periods, hosts and days -----------------------------------------------

TOP_WORDS_BY_MONTH_SQL = headline_prelude() + """,
mcounts AS (SELECT year(news_date) AS year, month(news_date) AS month, word, count(*) AS cnt
            FROM kept WHERE news_date IS NOT NULL GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       row_number() OVER (PARTITION BY year, month ORDER BY cnt DESC, word) AS rank, word, cnt
FROM mcounts QUALIFY rank <= 10"""

WEEKLY_TOP_WORDS_SQL = headline_prelude() + """,
wcounts AS (SELECT CAST(date_trunc('week', news_date) AS DATE) AS week_start, word, count(*) AS cnt
            FROM kept WHERE news_date IS NOT NULL GROUP BY ALL)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY cnt DESC, word) AS rank, word, cnt
FROM wcounts QUALIFY rank <= 10"""

TOP_WORDS_BY_SOURCE_HOST_SQL = headline_prelude() + """,
hcounts AS (SELECT regexp_replace(lower(source_host), '^www\\.', '') AS host, word, count(*) AS cnt
            FROM kept WHERE source_host IS NOT NULL GROUP BY ALL)
SELECT host, row_number() OVER (PARTITION BY host ORDER BY cnt DESC, word) AS rank, word, cnt
FROM hcounts QUALIFY rank <= 10"""

TOP_WORDS_PER_HOST_BY_YEAR_SQL = headline_prelude() + """,
hy AS (SELECT regexp_replace(lower(source_host), '^www\\.', '') AS host, year(news_date) AS year, word,
              count(*) AS cnt
       FROM kept WHERE source_host IS NOT NULL AND news_date IS NOT NULL GROUP BY ALL)
SELECT host, CAST(year AS INTEGER) AS year,
       row_number() OVER (PARTITION BY host, year ORDER BY cnt DESC, word) AS rank, word, cnt
FROM hy QUALIFY rank <= 10"""

DAILY_WORD_COUNTS_SQL = headline_prelude() + """
SELECT news_date, word, count(*) AS cnt FROM kept WHERE news_date IS NOT NULL GROUP BY ALL"""

WORD_BURST_DAYS_SQL = headline_prelude() + """,
daily AS (SELECT news_date, word, count(*) AS cnt FROM kept WHERE news_date IS NOT NULL GROUP BY ALL),
based AS (
  SELECT news_date, word, cnt,
         coalesce(sum(cnt) OVER (PARTITION BY word ORDER BY news_date
                  RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 28.0 AS baseline
  FROM daily)
SELECT news_date, word, cnt, baseline FROM based WHERE cnt >= 10 AND cnt >= 4 * baseline"""

WORD_LOOKUP_BY_YEAR_SQL = headline_prelude() + """,
years AS (SELECT DISTINCT year(news_date) AS year FROM posts WHERE news_date IS NOT NULL),
listed AS (SELECT unnest(['oil', 'war', 'police', 'election', 'vaccine']) AS word),
c AS (SELECT year(news_date) AS year, word, count(*) AS cnt FROM tokens
      WHERE news_date IS NOT NULL AND word IN (SELECT word FROM listed) GROUP BY ALL)
SELECT CAST(y.year AS INTEGER) AS year, l.word, coalesce(c.cnt, 0) AS cnt
FROM years y CROSS JOIN listed l LEFT JOIN c ON c.year = y.year AND c.word = l.word"""

WORD_SHARE_BY_YEAR_SQL = headline_prelude() + """,
top AS (SELECT word FROM counts ORDER BY cnt DESC, word LIMIT 100),
totals AS (SELECT year(news_date) AS year, count(*) AS total FROM kept
           WHERE news_date IS NOT NULL GROUP BY 1)
SELECT CAST(t.year AS INTEGER) AS year, w.word, coalesce(y.cnt, 0) AS cnt,
       coalesce(y.cnt, 0) / t.total AS share
FROM totals t CROSS JOIN top w LEFT JOIN ycounts y ON y.year = t.year AND y.word = w.word"""


# -- comparisons between years ---------------------------------------------

YEARS_CTE = """,
yrs AS (SELECT DISTINCT year(news_date) AS year FROM posts WHERE news_date IS NOT NULL),
yranked AS (
  SELECT year, row_number() OVER (PARTITION BY year ORDER BY cnt DESC, word) AS rank, word, cnt
  FROM ycounts QUALIFY rank <= 100)
"""

TFIDF_KEYWORDS_BY_YEAR_SQL = headline_prelude() + """,
scored AS (
  SELECT year, word, cnt,
         cnt * ln((SELECT count(DISTINCT year) FROM ycounts) / count(*) OVER (PARTITION BY word)) AS score
  FROM ycounts)
SELECT CAST(year AS INTEGER) AS year,
       row_number() OVER (PARTITION BY year ORDER BY round(score, 9) DESC, word) AS rank, word, cnt, score
FROM scored WHERE score > 0 QUALIFY rank <= 20"""

RISING_WORDS_BY_YEAR_SQL = headline_prelude() + YEARS_CTE + """,
changes AS (
  SELECT c.year, c.word, c.cnt, coalesce(p.cnt, 0) AS prev_cnt, c.cnt - coalesce(p.cnt, 0) AS delta
  FROM ycounts c LEFT JOIN ycounts p ON p.year = c.year - 1 AND p.word = c.word
  WHERE c.year - 1 IN (SELECT year FROM yrs))
SELECT CAST(year AS INTEGER) AS year, row_number() OVER (PARTITION BY year ORDER BY delta DESC, word) AS rank,
       word, cnt, prev_cnt, delta
FROM changes WHERE delta > 0 QUALIFY rank <= 20"""

NEW_WORDS_BY_YEAR_SQL = headline_prelude() + YEARS_CTE + """,
firsts AS (SELECT word, min(year) AS year FROM ycounts GROUP BY word)
SELECT CAST(y.year AS INTEGER) AS year, count(f.word) AS new_words
FROM yrs y LEFT JOIN firsts f ON f.year = y.year GROUP BY y.year"""

YEAR_SUMMARY_SQL = headline_prelude() + """,
p AS (SELECT year(news_date) AS year, count(*) AS posts FROM posts WHERE news_date IS NOT NULL GROUP BY 1),
t AS (SELECT year(news_date) AS year, count(*) AS tokens FROM tokens WHERE news_date IS NOT NULL GROUP BY 1),
k AS (SELECT year, sum(cnt) AS kept_tokens, count(*) AS distinct_words,
             count(*) FILTER (WHERE cnt = 1) AS hapax FROM ycounts GROUP BY year)
SELECT CAST(p.year AS INTEGER) AS year, p.posts, coalesce(t.tokens, 0) AS tokens,
       CAST(coalesce(k.kept_tokens, 0) AS BIGINT) AS kept_tokens,
       coalesce(k.distinct_words, 0) AS distinct_words, coalesce(k.hapax, 0) AS hapax
FROM p LEFT JOIN t ON t.year = p.year LEFT JOIN k ON k.year = p.year"""

VOCABULARY_OVERLAP_BETWEEN_YEARS_SQL = headline_prelude() + YEARS_CTE + """,
sizes AS (SELECT year, count(*) AS n FROM yranked GROUP BY year),
shared AS (SELECT a.year, count(*) AS shared FROM yranked a JOIN yranked b
           ON b.year = a.year - 1 AND b.word = a.word GROUP BY a.year)
SELECT CAST(y.year AS INTEGER) AS year, coalesce(s.shared, 0) AS shared,
       CASE WHEN coalesce(a.n, 0) + coalesce(b.n, 0) - coalesce(s.shared, 0) > 0
            THEN coalesce(s.shared, 0) / (coalesce(a.n, 0) + coalesce(b.n, 0) - coalesce(s.shared, 0))
            ELSE 0.0 END AS jaccard
FROM yrs y LEFT JOIN sizes a ON a.year = y.year LEFT JOIN sizes b ON b.year = y.year - 1
LEFT JOIN shared s ON s.year = y.year
WHERE y.year - 1 IN (SELECT year FROM yrs)"""

RANK_CHANGES_BETWEEN_YEARS_SQL = headline_prelude() + YEARS_CTE + """
SELECT CAST(a.year AS INTEGER) AS year, a.word, a.rank, b.rank AS prev_rank, b.rank - a.rank AS change
FROM yranked a LEFT JOIN yranked b ON b.year = a.year - 1 AND b.word = a.word
WHERE a.year - 1 IN (SELECT year FROM yrs)"""

HEADLINE_LENGTH_STATS_BY_YEAR_SQL = headline_prelude() + """,
lens AS (SELECT year(news_date) AS year, coalesce(len(toks), 0) AS length
         FROM toklists WHERE news_date IS NOT NULL),
ordered AS (SELECT year, length, row_number() OVER (PARTITION BY year ORDER BY length) AS pos,
                   count(*) OVER (PARTITION BY year) AS n FROM lens)
SELECT CAST(year AS INTEGER) AS year, count(*) AS posts, min(length) AS min_tokens,
       max(length) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_tokens,
       avg(length) AS avg_tokens, max(length) AS max_tokens
FROM ordered GROUP BY year"""


# -- phrases and associations ----------------------------------------------

BIGRAMS_CTE = """,
pairs AS (SELECT post_id, news_date, word AS first,
                 lead(word) OVER (PARTITION BY post_id ORDER BY position) AS second FROM kept)
"""

TOP_BIGRAMS_OVERALL_SQL = headline_prelude() + BIGRAMS_CTE + """,
bc AS (SELECT first, second, count(*) AS cnt FROM pairs WHERE second IS NOT NULL GROUP BY ALL)
SELECT row_number() OVER (ORDER BY cnt DESC, first, second) AS rank, first, second, cnt
FROM bc QUALIFY rank <= 100"""

TOP_BIGRAMS_BY_YEAR_SQL = headline_prelude() + BIGRAMS_CTE + """,
bc AS (SELECT year(news_date) AS year, first, second, count(*) AS cnt FROM pairs
       WHERE second IS NOT NULL AND news_date IS NOT NULL GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year,
       row_number() OVER (PARTITION BY year ORDER BY cnt DESC, first, second) AS rank, first, second, cnt
FROM bc QUALIFY rank <= 20"""

WORD_DOCUMENT_FREQUENCY_SQL = headline_prelude() + """,
dfs AS (SELECT word, count(DISTINCT post_id) AS posts FROM kept GROUP BY word)
SELECT row_number() OVER (ORDER BY posts DESC, word) AS rank, word, posts FROM dfs QUALIFY rank <= 100"""

POST_WORDS_CTE = """,
pw AS (SELECT DISTINCT post_id, word FROM kept),
dfs AS (SELECT word, count(*) AS posts FROM pw GROUP BY word)
"""

WORD_COOCCURRENCE_TOP_PAIRS_SQL = headline_prelude() + POST_WORDS_CTE + """,
pc AS (SELECT a.word AS word1, b.word AS word2, count(*) AS posts
       FROM pw a JOIN pw b ON a.post_id = b.post_id AND a.word < b.word GROUP BY ALL)
SELECT row_number() OVER (ORDER BY posts DESC, word1, word2) AS rank, word1, word2, posts
FROM pc QUALIFY rank <= 100"""

WORD_SIMILARITY_NEIGHBORS_SQL = headline_prelude() + POST_WORDS_CTE + """,
top AS (SELECT word FROM counts ORDER BY cnt DESC, word LIMIT 100),
both_ AS (SELECT a.word AS word, b.word AS neighbor, count(*) AS n
          FROM pw a JOIN pw b ON a.post_id = b.post_id AND a.word <> b.word
          WHERE a.word IN (SELECT word FROM top) GROUP BY ALL),
sim AS (SELECT x.word, x.neighbor, x.n / sqrt(da.posts * db.posts) AS similarity
        FROM both_ x JOIN dfs da ON da.word = x.word JOIN dfs db ON db.word = x.neighbor)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY round(similarity, 9) DESC, neighbor) AS rank,
       neighbor, similarity
FROM sim QUALIFY rank <= 5"""


# -- stop lists ------------------------------------------------------------

STOP_LIST_COVERAGE_SQL = headline_prelude() + """
SELECT s.word AS entry, count(t.word) AS removed
FROM stop s LEFT JOIN tokens t ON t.word = s.word GROUP BY s.word"""

STOP_LIST_COMPARE_SQL = """
WITH a AS (SELECT DISTINCT entry FROM stop_entries WHERE list_name = 'basic'),
b AS (SELECT DISTINCT entry FROM stop_entries WHERE list_name = 'extended')
SELECT entry, 'basic' AS only_in FROM (SELECT entry FROM a EXCEPT SELECT entry FROM b)
UNION ALL
SELECT entry, 'extended' AS only_in FROM (SELECT entry FROM b EXCEPT SELECT entry FROM a)"""
