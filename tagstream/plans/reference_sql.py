"""Reference SQL (DuckDB dialect) stating what the jobs compute, for testing them.

Each constant reads the input tables registered as views under their own names
and returns the same columns as the job of the same name. The SQL is written
independently of the Spark plans (joins and windows instead of array lambdas),
so agreement between the two is evidence for both.
"""

# DuckDB (RE2) spellings of the character classes used by the jobs.
WS = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
WORD = r"\p{L}\p{N}_"
HMS = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
NUMBER = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _clean_light(expr: str) -> str:
    return f"regexp_replace(regexp_replace({expr}, '[''\\p{{Nd}}]', '', 'g'), '[{WS}]', ' ', 'g')"


def _clean_prose(expr: str) -> str:
    aside = f"regexp_replace({expr}, '\\([{WORD}]*[{WS}]*\\)', '', 'g')"
    punct = f"regexp_replace(replace({aside}, 'chorus', ''), '[^{WORD}{WS}'']', ' ', 'g')"
    return _clean_light(punct)


def _watchlist(list_name: str) -> str:
    return f"watch AS (SELECT DISTINCT lower(term) AS term FROM watch_terms WHERE list_name = '{list_name}')"


RELAY = "relay AS (SELECT line_id, received_at AT TIME ZONE 'UTC' AS received_at, line FROM relay_lines)"

LEXICON = """lexicon AS (
  SELECT w AS word,
         count(*) FILTER (WHERE lexicon = 'positive') AS pos_weight,
         count(*) FILTER (WHERE lexicon = 'negative') AS neg_weight
  FROM (SELECT regexp_replace(word, '\\r$', '') AS w, lexicon FROM lexicon_entries)
  WHERE w <> '' GROUP BY w)"""

TAXONOMY = """taxonomy AS (
  SELECT tag, topic, topic_rank FROM (
    SELECT lower(tag) AS tag, topic, topic_rank,
           row_number() OVER (PARTITION BY lower(tag) ORDER BY topic_rank, tag_id) AS rn
    FROM topic_tags) WHERE rn = 1)"""

POSTS = """posts AS (
  SELECT delivery_id, received_at AT TIME ZONE 'UTC' AS received_at, author_id,
         CASE WHEN json_type(raw, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(raw, '$.id') AS BIGINT) END AS post_id,
         CASE WHEN json_type(raw, '$.lang') = 'VARCHAR' THEN json_extract_string(raw, '$.lang') END AS lang,
         json_extract_string(raw, '$.text') AS text
  FROM post_feed
  WHERE CASE WHEN coalesce(json_valid(raw), false) THEN json_type(raw) = 'OBJECT' AND json_type(raw, '$.text') = 'VARCHAR' ELSE false END)"""

REJECTS = """rejects AS (
  SELECT delivery_id, received_at AT TIME ZONE 'UTC' AS received_at, raw,
         CASE WHEN NOT coalesce(json_valid(raw), false) THEN 'invalid_json'
              WHEN json_type(raw) <> 'OBJECT' THEN 'invalid_json'
              WHEN json_type(raw, '$.text') IS NULL THEN 'missing_text'
              WHEN json_type(raw, '$.text') <> 'VARCHAR' THEN 'non_string_text' END AS reason
  FROM post_feed)"""

FEED_LINES = POSTS + """,
feed_lines AS (
  SELECT delivery_id, received_at, lang, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS line_no
  FROM (SELECT delivery_id, received_at, lang, regexp_split_to_array(text, '\\r\\n|\\r|\\n') AS parts FROM posts))"""

EN_LINES = FEED_LINES + """,
en_lines AS (SELECT delivery_id, line_no, received_at, line FROM feed_lines WHERE lang = 'en')"""


def _scoring(src: str, case_fold: bool = False, strip: bool = False) -> str:
    """CTEs ``scored_all(id, received_at, tag, topic, pos_hits, neg_hits, polarity)`` over ``src(id, received_at, txt)``."""
    clean = _clean_light("txt")
    if strip:
        clean = f"regexp_replace({clean}, '[^{WORD}#]', ' ', 'g')"
    tok = "lower(t.token)" if case_fold else "t.token"
    lex = ("(SELECT lower(word) AS word, sum(pos_weight) AS pos_weight, sum(neg_weight) AS neg_weight FROM lexicon GROUP BY 1)"
           if case_fold else "lexicon")
    return f"""{LEXICON},
{TAXONOMY},
toks AS (
  SELECT id, unnest(parts) AS token, generate_subscripts(parts, 1) AS pos
  FROM (SELECT id, string_split({clean}, ' ') AS parts FROM {src})),
topics AS (
  SELECT t.id, arg_min(x.tag, t.pos) AS tag, arg_min(x.topic, t.pos) AS topic
  FROM toks t JOIN taxonomy x ON lower(t.token) = x.tag GROUP BY t.id),
hits AS (
  SELECT t.id, sum(l.pos_weight) AS pos_hits, sum(l.neg_weight) AS neg_hits
  FROM toks t JOIN {lex} l ON l.word = {tok} GROUP BY t.id),
scored_all AS (
  SELECT s.id, s.received_at, tp.tag, tp.topic,
         CAST(coalesce(h.pos_hits, 0) AS BIGINT) AS pos_hits, CAST(coalesce(h.neg_hits, 0) AS BIGINT) AS neg_hits,
         CASE WHEN coalesce(h.pos_hits, 0) * 4 > coalesce(h.neg_hits, 0) * 5 THEN 1
              WHEN coalesce(h.neg_hits, 0) * 4 > coalesce(h.pos_hits, 0) * 5 THEN -1 ELSE 0 END AS polarity
  FROM {src} s LEFT JOIN topics tp ON tp.id = s.id LEFT JOIN hits h ON h.id = s.id)"""


RELAY_SRC = "src AS (SELECT line_id AS id, received_at AT TIME ZONE 'UTC' AS received_at, line AS txt FROM relay_lines)"


def _relay_scoring(**kw) -> str:
    return "WITH " + RELAY_SRC + ",\n" + _scoring("src", **kw)


def _counts(list_name: str, source: str = "relay", text: str = "line", by: str = "") -> str:
    return f"""{_watchlist(list_name)},
mentions AS (SELECT {by}lower(unnest(string_split({text}, ' '))) AS hashtag FROM {source})
SELECT {by}hashtag, count(*) AS hashtag_count FROM mentions WHERE hashtag IN (SELECT term FROM watch) GROUP BY ALL"""


def _sentiment(scored: str = "scored_all WHERE topic IS NOT NULL", n: str = "line_count") -> str:
    return f"""SELECT topic, CAST(sum(polarity) AS BIGINT) AS sentiment_sum, count(*) AS {n},
       CAST(sum(polarity) AS DOUBLE) / count(*) AS avg_sentiment
FROM {scored} GROUP BY topic"""


# ---------------------------------------------------------------- relay lines: trends

READ_RELAY_LINES_SQL = "SELECT line_id, received_at AT TIME ZONE 'UTC' AS received_at, line FROM relay_lines"

TOKENIZE_SQL = """SELECT line_id, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS token_no, unnest(parts) AS token
FROM (SELECT line_id, string_split(line, ' ') AS parts FROM relay_lines)"""

WATCHLIST_TERMS_SQL = f"WITH {_watchlist('default')} SELECT term FROM watch"

WATCHLIST_FILTER_SQL = f"""WITH {_watchlist('default')}, t AS ({TOKENIZE_SQL})
SELECT line_id, token_no, token FROM t WHERE lower(token) IN (SELECT term FROM watch)"""

HASHTAG_MENTIONS_SQL = f"""WITH {_watchlist('default')}, t AS (
  SELECT line_id, received_at AT TIME ZONE 'UTC' AS received_at,
         CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS token_no, unnest(parts) AS token
  FROM (SELECT line_id, received_at, string_split(line, ' ') AS parts FROM relay_lines))
SELECT line_id, token_no, received_at, lower(token) AS hashtag FROM t WHERE lower(token) IN (SELECT term FROM watch)"""

HASHTAG_COUNTS_SQL = f"WITH {RELAY},\n{_counts('default')}"

HASHTAG_COUNTS_PER_RELAY_SQL = f"WITH {_watchlist('default')},\n" + \
    "mentions AS (SELECT relay, lower(unnest(string_split(line, ' '))) AS hashtag FROM relay_lines)\n" + \
    "SELECT relay, hashtag, count(*) AS hashtag_count FROM mentions WHERE hashtag IN (SELECT term FROM watch) GROUP BY ALL"

HASHTAG_COUNTS_CUSTOM_LIST_SQL = f"WITH {RELAY},\n{_counts('energy')}"

HASHTAG_COUNTS_PER_HOUR_SQL = f"""WITH {_watchlist('default')}, m AS ({HASHTAG_MENTIONS_SQL})
SELECT make_timestamp((epoch_us(received_at) // 3600000000) * 3600000000) AS hour_start, hashtag, count(*) AS mentions
FROM m GROUP BY ALL"""

TOP_TRENDING_HASHTAGS_SQL = """WITH h AS (
  SELECT lower(unnest(string_split(line, ' '))) AS hashtag FROM relay_lines),
c AS (SELECT hashtag, count(*) AS hashtag_count FROM h WHERE hashtag LIKE '#_%' GROUP BY hashtag)
SELECT CAST(row_number() OVER (ORDER BY hashtag_count DESC, hashtag) AS INTEGER) AS rank, hashtag, hashtag_count
FROM c ORDER BY hashtag_count DESC, hashtag LIMIT 10"""

RISING_HASHTAGS_SQL = """WITH d AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, line FROM relay_lines),
h AS (SELECT day, lower(unnest(string_split(line, ' '))) AS hashtag FROM d),
c AS (SELECT day, hashtag, count(*) AS n FROM h WHERE hashtag LIKE '#_%' GROUP BY ALL),
r AS (SELECT c.day, c.hashtag, c.n AS mentions, coalesce(p.n, 0) AS previous_mentions
      FROM c LEFT JOIN c p ON p.hashtag = c.hashtag AND p.day = c.day - 1)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY mentions - previous_mentions DESC, hashtag) AS INTEGER) AS rank,
       hashtag, mentions, previous_mentions
FROM r WHERE mentions > previous_mentions AND day > (SELECT min(day) FROM d) QUALIFY rank <= 10"""

HASHTAG_PAIRS_SQL = """WITH l AS (SELECT row_number() OVER () AS id, line FROM relay_lines),
t AS (SELECT DISTINCT id, hashtag FROM (SELECT id, lower(unnest(string_split(line, ' '))) AS hashtag FROM l) WHERE hashtag LIKE '#_%'),
n AS (SELECT hashtag, count(*) AS n FROM t GROUP BY hashtag),
p AS (SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS lines
      FROM t a JOIN t b ON a.id = b.id AND a.hashtag < b.hashtag GROUP BY ALL)
SELECT hashtag_a, hashtag_b, lines, x.n AS lines_a, y.n AS lines_b
FROM p JOIN n x ON x.hashtag = hashtag_a JOIN n y ON y.hashtag = hashtag_b"""

HASHTAG_SNAPSHOT_SQL_SQL = HASHTAG_COUNTS_SQL

CHART_PAYLOAD_SQL = f"""WITH c AS ({HASHTAG_COUNTS_SQL}),
a AS (SELECT coalesce(list(hashtag ORDER BY hashtag_count DESC, hashtag), []::VARCHAR[]) AS labels,
             coalesce(list(hashtag_count ORDER BY hashtag_count DESC, hashtag), []::BIGINT[]) AS counts FROM c)
SELECT labels, counts, '{{"labels":' || CAST(to_json(labels) AS VARCHAR) || ',"counts":' || CAST(to_json(counts) AS VARCHAR) || '}}' AS payload FROM a"""

HASHTAG_TIMELINE_HOURLY_SQL = f"""WITH m AS ({HASHTAG_MENTIONS_SQL}),
per AS (SELECT make_timestamp((epoch_us(received_at) // 3600000000 + 1) * 3600000000) AS tick, hashtag, count(*) AS n FROM m GROUP BY ALL),
firsts AS (SELECT hashtag, min(tick) AS first_tick FROM per GROUP BY hashtag),
grid AS (SELECT f.hashtag, unnest(generate_series(f.first_tick, (SELECT max(tick) FROM per), INTERVAL 1 HOUR)) AS tick FROM firsts f)
SELECT g.tick, g.hashtag, CAST(sum(coalesce(p.n, 0)) OVER (PARTITION BY g.hashtag ORDER BY g.tick) AS BIGINT) AS hashtag_count
FROM grid g LEFT JOIN per p ON p.hashtag = g.hashtag AND p.tick = g.tick"""

# ---------------------------------------------------------------- relay lines: sentiment

READ_LEXICON_SQL = f"WITH {LEXICON} SELECT word, pos_weight, neg_weight FROM lexicon"

RESOLVED_TAXONOMY_SQL = f"WITH {TAXONOMY} SELECT tag, topic, topic_rank FROM taxonomy"

CLEAN_POSTS_SQL = f"SELECT line_id, {_clean_light('line')} AS clean FROM relay_lines"

ASSIGN_TOPIC_SQL = _relay_scoring() + "\nSELECT id AS line_id, tag, topic FROM scored_all"

ASSIGN_TOPIC_STRIPPED_SQL = _relay_scoring(strip=True) + "\nSELECT id AS line_id, tag, topic FROM scored_all"

TOPIC_FILTER_SQL = _relay_scoring() + "\nSELECT s.id AS line_id, r.line FROM scored_all s JOIN relay_lines r ON r.line_id = s.id WHERE s.topic IS NOT NULL"

LEXICON_HITS_SQL = _relay_scoring() + "\nSELECT id AS line_id, pos_hits, neg_hits FROM scored_all"

LEXICON_HITS_LARGE_LEXICON_SQL = LEXICON_HITS_SQL.replace("FROM lexicon_entries", "FROM large_lexicon")

LEXICON_CANDIDATES_SQL = f"""WITH {LEXICON},
l AS (SELECT row_number() OVER () AS id, {_clean_light('line')} AS clean FROM relay_lines),
t AS (SELECT id, unnest(string_split(clean, ' ')) AS word FROM l),
h AS (SELECT id, coalesce(sum(pos_weight), 0) AS pos, coalesce(sum(neg_weight), 0) AS neg FROM t LEFT JOIN lexicon USING (word) GROUP BY id),
p AS (SELECT id, CASE WHEN 4 * pos > 5 * neg THEN 1 WHEN 4 * neg > 5 * pos THEN -1 ELSE 0 END AS polarity FROM h)
SELECT word, count(*) FILTER (WHERE polarity = 1) AS positive_lines, count(*) FILTER (WHERE polarity = -1) AS negative_lines,
       count(*) FILTER (WHERE polarity = 0) AS neutral_lines
FROM (SELECT DISTINCT id, word FROM t WHERE word <> '') JOIN p USING (id)
WHERE word NOT IN (SELECT word FROM lexicon) GROUP BY word HAVING count(*) FILTER (WHERE polarity <> 0) > 0"""

LINE_POLARITY_SQL = _relay_scoring() + "\nSELECT id AS line_id, polarity FROM scored_all"

SCORE_LINES_SQL = _relay_scoring() + "\nSELECT id AS line_id, received_at, topic, polarity FROM scored_all WHERE topic IS NOT NULL"

TOPIC_TOTALS_SQL = _relay_scoring() + """
SELECT topic, CAST(sum(polarity) AS BIGINT) AS sentiment_sum, count(*) AS line_count FROM scored_all WHERE topic IS NOT NULL GROUP BY topic"""

TOPIC_SENTIMENT_SQL = _relay_scoring() + "\n" + _sentiment()

TOPIC_SENTIMENT_CASE_FOLDED_SQL = _relay_scoring(case_fold=True) + "\n" + _sentiment()

TOPIC_SENTIMENT_PER_HOUR_SQL = _relay_scoring() + """
SELECT make_timestamp((epoch_us(received_at) // 3600000000) * 3600000000) AS hour_start, topic,
       CAST(sum(polarity) AS BIGINT) AS sentiment_sum, count(*) AS line_count,
       CAST(sum(polarity) AS DOUBLE) / count(*) AS avg_sentiment
FROM scored_all WHERE topic IS NOT NULL GROUP BY ALL"""


def _topic_timeline(step_us: int, interval: str) -> str:
    return f""",
per AS (SELECT make_timestamp((epoch_us(received_at) // {step_us} + 1) * {step_us}) AS tick, topic,
               sum(polarity) AS s, count(*) AS n FROM scored_all WHERE topic IS NOT NULL GROUP BY ALL),
grid AS (SELECT t.topic, unnest(generate_series((SELECT min(tick) FROM per), (SELECT max(tick) FROM per), INTERVAL {interval})) AS tick
         FROM (SELECT DISTINCT topic FROM topic_tags) t),
cum AS (SELECT g.tick, g.topic,
               CAST(sum(coalesce(p.s, 0)) OVER w AS BIGINT) AS sentiment_sum,
               CAST(sum(coalesce(p.n, 0)) OVER w AS BIGINT) AS line_count
        FROM grid g LEFT JOIN per p ON p.topic = g.topic AND p.tick = g.tick
        WINDOW w AS (PARTITION BY g.topic ORDER BY g.tick))
SELECT tick, topic, sentiment_sum, line_count,
       CASE WHEN line_count > 0 THEN CAST(sentiment_sum AS DOUBLE) / line_count END AS avg_sentiment FROM cum"""


TOPIC_TIMELINE_HOURLY_SQL = _relay_scoring() + _topic_timeline(3600000000, "1 HOUR")

TOPIC_TIMELINE_WIDE_SQL = f"""WITH tl AS ({TOPIC_TIMELINE_HOURLY_SQL}),
ord AS (SELECT topic, min(topic_rank) AS r FROM topic_tags GROUP BY topic)
SELECT tick, list(tl.topic ORDER BY ord.r, tl.topic) AS topics, list(avg_sentiment ORDER BY ord.r, tl.topic) AS avg_values
FROM tl JOIN ord USING (topic) GROUP BY tick"""

# ---------------------------------------------------------------- raw feed

PARSE_POSTS_SQL = f"WITH {POSTS} SELECT delivery_id, received_at, author_id, post_id, lang, text FROM posts"

REJECTED_POSTS_SQL = f"WITH {REJECTS} SELECT delivery_id, received_at, raw, reason FROM rejects WHERE reason IS NOT NULL"

REJECTED_POSTS_SUMMARY_SQL = f"WITH {REJECTS} SELECT reason, count(*) AS deliveries FROM rejects WHERE reason IS NOT NULL GROUP BY reason"

FRAME_LINES_SQL = f"WITH {FEED_LINES} SELECT delivery_id, CAST(line_no AS INTEGER) AS line_no, received_at, lang, line FROM feed_lines"

LANGUAGE_FILTER_SQL = f"WITH {POSTS} SELECT delivery_id, received_at, lang, text FROM posts WHERE lang = 'en'"

TRACK_FILTER_SQL = f"""WITH {POSTS}, {_watchlist('track')}
SELECT delivery_id, text FROM posts
WHERE list_has_any(regexp_split_to_array(lower(text), '[^{WORD}#]'), (SELECT list(term) FROM watch))"""

FEED_INGEST_JOB_SQL = f"WITH {EN_LINES} SELECT delivery_id, CAST(line_no AS INTEGER) AS line_no, received_at, line FROM en_lines"

HASHTAG_COUNTS_PER_LANGUAGE_SQL = f"WITH {FEED_LINES},\n" + _counts("default", "feed_lines", by="lang, ")

HASHTAG_TREND_JOB_SQL = f"WITH {EN_LINES},\n" + _counts("default", "en_lines")

_EN_LINE_SCORING = (f"WITH {EN_LINES},\nsrc AS (SELECT delivery_id * 100000 + line_no AS id, received_at, line AS txt FROM en_lines),\n"
                    + _scoring("src"))

TOPIC_SENTIMENT_JOB_SQL = _EN_LINE_SCORING + "\n" + _sentiment()

TOPIC_SENTIMENT_TIMELINE_JOB_SQL = _EN_LINE_SCORING + _topic_timeline(2000000, "2 SECOND")

_POST_SCORING = (f"WITH {POSTS},\nsrc AS (SELECT delivery_id AS id, received_at, text AS txt FROM posts WHERE lang = 'en'),\n"
                 + _scoring("src"))

POST_SENTIMENT_SQL = _POST_SCORING + "\nSELECT id AS delivery_id, tag, topic, pos_hits, neg_hits, polarity FROM scored_all"

TOPIC_SENTIMENT_PER_POST_SQL = _POST_SCORING + "\n" + _sentiment(n="post_count")

# ---------------------------------------------------------------- prose

CLEAN_PROSE_SQL = f"SELECT doc_id, {_clean_prose('body')} AS clean FROM prose_docs"

REMOVE_STOPWORDS_SQL = f"""SELECT doc_id,
       CASE WHEN body IS NOT NULL THEN list_filter(string_split_regex({_clean_prose('body')}, ' +'),
            lambda t: t <> '' AND length(t) > 1 AND NOT list_contains(s.stops, t)) END AS tokens
FROM prose_docs, (SELECT list(word) AS stops FROM stop_words) s"""

PROSE_SENTIMENT_JOB_SQL = f"""WITH {LEXICON}, d AS ({REMOVE_STOPWORDS_SQL}),
t AS (SELECT doc_id, unnest(tokens) AS token FROM d),
h AS (SELECT doc_id, sum(l.pos_weight) AS p, sum(l.neg_weight) AS n FROM t JOIN lexicon l ON l.word = t.token GROUP BY doc_id),
s AS (SELECT d.doc_id, CAST(len(d.tokens) AS INTEGER) AS n_tokens,
             CASE WHEN d.tokens IS NOT NULL THEN CAST(coalesce(h.p, 0) AS BIGINT) END AS pos_hits,
             CASE WHEN d.tokens IS NOT NULL THEN CAST(coalesce(h.n, 0) AS BIGINT) END AS neg_hits
      FROM d LEFT JOIN h USING (doc_id))
SELECT doc_id, n_tokens, pos_hits, neg_hits,
       CAST(CASE WHEN pos_hits IS NULL THEN NULL WHEN pos_hits * 4 > neg_hits * 5 THEN 1
                 WHEN neg_hits * 4 > pos_hits * 5 THEN -1 ELSE 0 END AS INTEGER) AS polarity
FROM s"""

PROSE_POLARITY_SUMMARY_SQL = f"WITH p AS ({PROSE_SENTIMENT_JOB_SQL}) SELECT polarity, count(*) AS documents FROM p GROUP BY polarity"

# ---------------------------------------------------------------- timeline files

TIMELINE_DATA = """lines AS (SELECT file_name, line_no, line, string_split(line, ',') AS cells FROM timeline_csv),
hdr AS (SELECT file_name, min(line_no) AS hline FROM lines WHERE cells[1] = 'Time' GROUP BY file_name),
hdrc AS (SELECT l.file_name, h.hline, l.cells AS header FROM lines l JOIN hdr h ON l.file_name = h.file_name AND l.line_no = h.hline),
data AS (SELECT l.file_name, l.line_no, l.cells, h.header FROM lines l JOIN hdrc h USING (file_name)
         WHERE l.line_no > h.hline AND l.cells[1] <> 'Time' AND l.line <> '')"""

READ_TIMELINE_SQL = f"""WITH {TIMELINE_DATA}
SELECT file_name, line_no, cells[1] AS time_of_day, CAST(p AS INTEGER) AS topic_pos, header[p + 1] AS topic, cells[p + 1] AS cell
FROM data, range(1, len(header)) r(p)"""

_VALUE = f"CASE WHEN regexp_full_match(cell, '{NUMBER}') THEN CAST(regexp_replace(cell, '^\\s+|\\s+$', '', 'g') AS DOUBLE) ELSE 0.0 END"

TIMELINE_SERIES_SQL = f"""WITH r AS ({READ_TIMELINE_SQL})
SELECT file_name, line_no, topic_pos, topic, coalesce({_VALUE}, 0.0) AS value FROM r"""

ELAPSED_SECONDS_SQL = f"""WITH {TIMELINE_DATA},
k AS (SELECT file_name, line_no, cells[1] AS time_of_day,
             CAST(split_part(cells[1], ':', 1) AS BIGINT) * 3600 + CAST(split_part(cells[1], ':', 2) AS BIGINT) * 60
             + CAST(split_part(cells[1], ':', 3) AS BIGINT) AS s
      FROM data WHERE regexp_full_match(cells[1], '{HMS}')),
d AS (SELECT *, CASE WHEN s < lag(s) OVER (PARTITION BY file_name ORDER BY line_no) THEN 1 ELSE 0 END AS inc FROM k)
SELECT file_name, line_no, time_of_day,
       CAST(s + 86400 * sum(inc) OVER (PARTITION BY file_name ORDER BY line_no)
            - first_value(s) OVER (PARTITION BY file_name ORDER BY line_no) AS BIGINT) AS elapsed_s
FROM d"""

TIMELINE_SERIES_JOB_SQL = f"""WITH s AS ({TIMELINE_SERIES_SQL}), e AS ({ELAPSED_SECONDS_SQL})
SELECT s.file_name, s.line_no, s.topic_pos, s.topic, e.elapsed_s, s.value FROM s JOIN e USING (file_name, line_no)"""

TIMELINE_CSV_ISSUES_SQL = f"""WITH lines AS (SELECT file_name, line_no, line, string_split(line, ',') AS cells FROM timeline_csv),
hdr AS (SELECT file_name, min(line_no) AS hline FROM lines WHERE cells[1] = 'Time' GROUP BY file_name),
hdrc AS (SELECT l.file_name, h.hline, len(l.cells) AS hn FROM lines l JOIN hdr h ON l.file_name = h.file_name AND l.line_no = h.hline),
x AS (SELECT l.*, h.hline, h.hn FROM lines l LEFT JOIN hdrc h USING (file_name) WHERE l.line <> ''),
i AS (SELECT file_name, line_no,
             CASE WHEN hline IS NULL OR line_no < hline THEN 'no_header'
                  WHEN cells[1] = 'Time' AND line_no > hline THEN 'repeated_header'
                  WHEN cells[1] = 'Time' THEN NULL
                  WHEN len(cells) < hn THEN 'short_row'
                  WHEN len(cells) > hn THEN 'long_row'
                  WHEN NOT regexp_full_match(cells[1], '{HMS}') THEN 'bad_time'
                  WHEN len(list_filter(cells[2:], lambda c: c <> '' AND NOT regexp_full_match(c, '{NUMBER}'))) > 0 THEN 'bad_value'
             END AS issue FROM x)
SELECT file_name, line_no, issue FROM i WHERE issue IS NOT NULL"""

TIMELINE_ROUNDTRIP_SQL = f"""WITH t AS ({TOPIC_TIMELINE_HOURLY_SQL})
SELECT CAST(epoch(tick) - epoch(min(tick) OVER ()) AS BIGINT) AS elapsed_s, topic, coalesce(avg_sentiment, 0.0) AS value FROM t"""


# ---------------------------------------------------------------- live jobs

# A carriage return ends a line that arrives as plain text.
PIECES = "relay AS (SELECT unnest(string_split(line, chr(13))) AS line FROM relay_lines)"

HASHTAG_LIVE_SQL = f"WITH {PIECES},\n{_counts('track')}"

TOPIC_LIVE_SQL = f"""WITH {PIECES}, src AS (SELECT row_number() OVER () AS id, NULL AS received_at, line AS txt FROM relay),
{_scoring("src")}
{_sentiment()}"""

FEED_LIVE_SQL = f"""WITH {FEED_LINES}, {_watchlist('track').replace('watch AS', 'track AS')},
kept AS (SELECT DISTINCT delivery_id FROM posts, unnest(regexp_split_to_array(lower(text), '[^{WORD}#]')) t(piece)
         WHERE lang = 'en' AND piece IN (SELECT term FROM track)),
src AS (SELECT row_number() OVER () AS id, received_at, line AS txt FROM feed_lines WHERE delivery_id IN (SELECT delivery_id FROM kept)),
{_scoring("src").replace("FROM lexicon_entries", "FROM large_lexicon")},
hashtags AS ({_counts('default', 'src', 'txt').replace('watch AS', 'WITH watch AS', 1)}),
topics_seen AS ({_sentiment()})
SELECT 'hashtag' AS board, hashtag AS name, hashtag_count AS n, NULL AS sentiment_sum, NULL AS avg_sentiment FROM hashtags
UNION ALL SELECT 'topic', topic, line_count, sentiment_sum, avg_sentiment FROM topics_seen"""


DAILY_HASHTAG_REPORT_SQL = f"""WITH {POSTS},
dated AS (SELECT p.*, CASE WHEN json_type(raw, '$.created_at') = 'VARCHAR'
                           THEN try_strptime(json_extract_string(raw, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') END AS created
          FROM posts p JOIN post_feed USING (delivery_id)),
once AS (SELECT * FROM dated QUALIFY post_id IS NULL OR row_number() OVER (PARTITION BY post_id ORDER BY received_at, delivery_id) = 1),
mentions AS (SELECT DISTINCT delivery_id, author_id, CAST(created AT TIME ZONE 'UTC' AS DATE) AS day, lower(tag) AS hashtag
             FROM once, unnest(string_split(regexp_replace(text, '\\r\\n|\\r|\\n', ' ', 'g'), ' ')) t(tag)
             WHERE tag LIKE '#_%')
SELECT day, hashtag, count(*) AS posts, count(DISTINCT author_id) AS authors FROM mentions GROUP BY ALL"""

# Totals of a job that stopped before 6 March 2026, against all lines.
RUNNING_TOTALS_AUDIT_SQL = f"""WITH {_watchlist('default')},
mentions AS (SELECT received_at AT TIME ZONE 'UTC' < TIMESTAMP '2026-03-06' AS early, lower(unnest(string_split(line, ' '))) AS hashtag FROM relay_lines)
SELECT hashtag, count(*) FILTER (early) AS stored_count, count(*) AS recount, count(*) FILTER (early) - count(*) AS difference
FROM mentions WHERE hashtag IN (SELECT term FROM watch) GROUP BY hashtag HAVING count(*) FILTER (NOT early) > 0"""

TRACKED_PHRASES_SQL = f"""WITH {POSTS},
held AS (SELECT received_at, list_distinct(regexp_split_to_array(lower(text), '[^{WORD}#]')) AS terms FROM posts),
titles AS (SELECT doc_id, title, list_filter(regexp_split_to_array(lower(title), '[^{WORD}#]'), lambda t: t <> '') AS terms FROM prose_docs)
SELECT doc_id, title, count(*) AS posts, min(received_at) AS first_received_at
FROM titles t JOIN held h ON list_has_all(h.terms, t.terms) WHERE len(t.terms) > 0 GROUP BY ALL"""

REPOST_THREADS_SQL = f"""WITH RECURSIVE {POSTS},
seen AS MATERIALIZED (SELECT p.*, CASE WHEN json_type(raw, '$.repost_of') IN ('BIGINT', 'UBIGINT')
                          THEN try_cast(json_extract(raw, '$.repost_of') AS BIGINT) END AS repost_of
         FROM posts p JOIN post_feed USING (delivery_id)),
links AS (SELECT post_id AS a, repost_of AS b FROM seen WHERE repost_of <> post_id
          UNION SELECT repost_of, post_id FROM seen WHERE repost_of <> post_id),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
roots AS (SELECT a AS post_id, min(b) AS thread_id FROM reach GROUP BY a)
SELECT thread_id, count(DISTINCT post_id) AS posts, count(DISTINCT author_id) AS authors,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM seen JOIN roots USING (post_id) GROUP BY thread_id"""

RELAY_RECONCILIATION_SQL = f"""WITH {EN_LINES},
sent AS (SELECT unnest(string_split(regexp_replace(line, '\\r$', ''), chr(13))) AS line FROM relay_lines),
e AS (SELECT line, count(*) AS n FROM en_lines GROUP BY line),
f AS (SELECT line, count(*) AS n FROM sent GROUP BY line)
SELECT line, coalesce(e.n, 0) AS expected, coalesce(f.n, 0) AS forwarded FROM e FULL JOIN f USING (line)
WHERE coalesce(e.n, 0) <> coalesce(f.n, 0)"""

UNTAGGED_LINE_TOPICS_SQL = f"""WITH {TAXONOMY},
l AS (SELECT row_number() OVER () AS id, line_id, string_split({_clean_light('line')}, ' ') AS parts FROM relay_lines),
t AS (SELECT id, lower(unnest(parts)) AS word, generate_subscripts(parts, 1) AS pos FROM l),
tagged AS (SELECT id, arg_min(topic, pos) AS topic FROM t JOIN taxonomy ON word = tag GROUP BY id),
words AS (SELECT id, word FROM t WHERE word <> '' AND word NOT IN (SELECT tag FROM taxonomy)),
taught AS (SELECT topic, word, count(*) AS n FROM words JOIN tagged USING (id) GROUP BY ALL),
v AS (SELECT count(DISTINCT word) AS v FROM taught),
topics AS (SELECT topic, lines, coalesce(words, 0) AS words, (SELECT min(topic_rank) FROM topic_tags x WHERE x.topic = c.topic) AS topic_rank
           FROM (SELECT topic, count(*) AS lines FROM tagged GROUP BY topic) c
           LEFT JOIN (SELECT topic, sum(n) AS words FROM taught GROUP BY topic) USING (topic)),
known AS (SELECT id, word FROM words WHERE word IN (SELECT word FROM taught) AND id NOT IN (SELECT id FROM tagged)),
sums AS (SELECT k.id, o.topic, sum(ln((coalesce(g.n, 0) + 1) / (o.words + v.v))) AS s
         FROM known k CROSS JOIN topics o CROSS JOIN v LEFT JOIN taught g ON g.topic = o.topic AND g.word = k.word GROUP BY ALL),
scores AS (SELECT l.id, l.line_id, o.topic, o.topic_rank, ln(o.lines / (SELECT sum(lines) FROM topics)) + coalesce(s.s, 0) AS score
           FROM l LEFT JOIN topics o ON true LEFT JOIN sums s ON s.id = l.id AND s.topic = o.topic
           WHERE l.id NOT IN (SELECT id FROM tagged)),
best AS (SELECT *, max(score) OVER (PARTITION BY id) AS top FROM scores)
SELECT line_id, topic, score FROM best WHERE score IS NULL OR score > top - 1e-9
QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic_rank, topic) = 1"""
