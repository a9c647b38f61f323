"""Reference SQL (DuckDB dialect) stating what each corpus job returns.

The tables are views under their own names. Tests run these statements in
DuckDB and compare them with the Spark jobs row for row. DuckDB lower-cases
'İ' to a plain 'i', so the statements spell out the full mapping ('i' +
U+0307) and the Greek final sigma before lower-casing.
"""

from __future__ import annotations

# Lines of readable files in their latest version, minus deleted files, each line once.
CURRENT_CORPUS_CTE = r"""
readable AS (
  SELECT * FROM corpus_lines
  WHERE NOT contains(path, '/') AND NOT starts_with(path, '_') AND NOT starts_with(path, '.')
), latest AS (
  SELECT path, max(modified_at) AS modified_at FROM readable GROUP BY path
), deletions AS (
  SELECT path, max(seen_at) AS deleted_at FROM file_events WHERE action = 'deleted' GROUP BY path
), live AS (
  SELECT l.path, l.modified_at FROM latest l LEFT JOIN deletions d USING (path)
  WHERE d.deleted_at IS NULL OR d.deleted_at <= l.modified_at
), corpus AS (
  SELECT DISTINCT r.path AS doc_id, r."offset", r.text, r.modified_at
  FROM readable r JOIN live v ON r.path = v.path AND r.modified_at = v.modified_at
)"""

# Word runs of each corpus line, then the runs made only of a-z and 0-9.
TOKENS_CTE = CURRENT_CORPUS_CTE + r""", lowered AS (
  SELECT doc_id, "offset",
         lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)),
                              '(\p{L}\p{Mn}*)Σ(\P{L}|$)', '\1ς\2', 'g')) AS t
  FROM corpus
), pieces AS (
  SELECT doc_id, "offset", unnest(regexp_extract_all(t, '[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*')) AS piece
  FROM lowered
), tokens AS (
  SELECT doc_id, "offset", piece AS word FROM pieces WHERE regexp_full_match(piece, '[a-z0-9]+')
), counts AS (
  SELECT word, count(*) AS freq FROM tokens GROUP BY word
)"""

# Entries of the default skip list: text before the first comma of each line.
SKIP_CTE = r""", skip AS (
  SELECT DISTINCT split_part(line, ',', 1) AS entry FROM skip_lists WHERE list_name = 'stopwords.csv'
), kept AS (
  SELECT * FROM tokens WHERE word NOT IN (SELECT entry FROM skip)
), tf AS (
  SELECT word, doc_id, count(*) AS tf FROM kept GROUP BY word, doc_id
)"""

CURRENT_CORPUS_SQL = "WITH " + CURRENT_CORPUS_CTE + " SELECT * FROM corpus"

CORPUS_AS_OF_SQL = r"""
WITH readable AS (
  SELECT * FROM corpus_lines
  WHERE NOT contains(path, '/') AND NOT starts_with(path, '_') AND NOT starts_with(path, '.')
    AND modified_at <= TIMESTAMPTZ '2026-11-01 00:00:00+00'
), latest AS (
  SELECT path, max(modified_at) AS modified_at FROM readable GROUP BY path
), deletions AS (
  SELECT path, max(seen_at) AS deleted_at FROM file_events
  WHERE action = 'deleted' AND seen_at <= TIMESTAMPTZ '2026-11-01 00:00:00+00' GROUP BY path
), live AS (
  SELECT l.path, l.modified_at FROM latest l LEFT JOIN deletions d USING (path)
  WHERE d.deleted_at IS NULL OR d.deleted_at <= l.modified_at
)
SELECT DISTINCT r.path AS doc_id, r."offset", r.text, r.modified_at
FROM readable r JOIN live v ON r.path = v.path AND r.modified_at = v.modified_at
"""

TOKENIZE_SQL = "WITH " + TOKENS_CTE + " SELECT doc_id, \"offset\", piece FROM pieces"
FILTER_TOKENS_SQL = "WITH " + TOKENS_CTE + " SELECT doc_id, \"offset\", word FROM tokens"
WORD_COUNT_SQL = "WITH " + TOKENS_CTE + " SELECT word, freq FROM counts"
STOP_WORDS_SQL = "WITH " + TOKENS_CTE + " SELECT word, freq FROM counts WHERE freq > 4000"
RANK_STOP_WORDS_SQL = (
    "WITH " + TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY freq DESC, word) AS INTEGER) AS rank, word, freq
FROM counts WHERE freq > 4000"""
)
TOP_K_STOP_WORDS_SQL = (
    "WITH " + TOKENS_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY freq DESC, word) AS INTEGER) AS rank, word, freq
  FROM counts WHERE freq > 4000) WHERE rank <= 10"""
)
REMOVE_STOP_WORDS_SQL = "WITH " + TOKENS_CTE + SKIP_CTE + ' SELECT doc_id, "offset", word FROM kept'
TERM_FREQUENCY_SQL = "WITH " + TOKENS_CTE + SKIP_CTE + " SELECT word, doc_id, tf FROM tf"
DOCUMENT_FREQUENCY_SQL = (
    "WITH " + TOKENS_CTE + """
SELECT word, count(DISTINCT doc_id) AS df, count(*) AS cf FROM tokens GROUP BY word"""
)
DOCUMENT_WORD_COUNT_SQL = "SELECT CAST(NULL AS VARCHAR) AS doc_id, CAST(0 AS BIGINT) AS n_words"
DOCUMENT_WORD_COUNTS_ALL_SQL = (
    "WITH " + TOKENS_CTE + SKIP_CTE + """
SELECT d.doc_id, CAST(coalesce(k.n, 0) AS BIGINT) AS n_words
FROM (SELECT DISTINCT doc_id FROM corpus) d
LEFT JOIN (SELECT doc_id, count(*) AS n FROM kept GROUP BY doc_id) k USING (doc_id)"""
)
TOP_WORDS_PER_DOCUMENT_SQL = (
    "WITH " + TOKENS_CTE + SKIP_CTE + """
SELECT doc_id, rank, word, tf FROM (
  SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY tf DESC, word) AS INTEGER) AS rank,
         word, tf FROM tf) WHERE rank <= 5"""
)
FREQUENCY_INDEX_SQL = (
    "WITH " + TOKENS_CTE + SKIP_CTE + """
SELECT word, list({'doc_id': doc_id, 'tf': tf} ORDER BY doc_id) AS postings FROM tf GROUP BY word"""
)
INVERTED_INDEX_SQL = (
    "WITH " + TOKENS_CTE + SKIP_CTE + """
SELECT word, list(doc_id ORDER BY doc_id) AS docs FROM kept GROUP BY word"""
)
NUMBER_TERMS_SQL = (
    "WITH " + TOKENS_CTE + SKIP_CTE + """
SELECT CAST(row_number() OVER (ORDER BY word) AS BIGINT) AS term_id, word
FROM (SELECT DISTINCT word FROM tf)"""
)
SCAN_SKIP_LIST_SQL = (
    "SELECT DISTINCT split_part(line, ',', 1) AS entry FROM skip_lists WHERE list_name = 'stopwords.csv'"
)
# Lines of the first saved run (in name order), parsed, with whether each is well formed.
SCAN_WORD_COUNTS_FIRST_RUN_SQL = r"""
WITH r AS (SELECT min(run) AS run FROM count_shards),
l AS (SELECT line, CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS c
      FROM count_shards WHERE run = (SELECT run FROM r))
SELECT CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS word,
       TRY_CAST(c AS BIGINT) AS freq,
       regexp_full_match(c, '[+-]?[0-9]+') AND TRY_CAST(c AS BIGINT) IS NOT NULL AS ok
FROM l
"""
# A count line is accepted when the text after its first tab is a sign and digits within bigint.
_COUNT_TEXT = "CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END"
VALIDATE_WORD_COUNT_LINES_SQL = f"""
SELECT run, shard, line_no, line FROM count_shards
WHERE NOT (regexp_full_match({_COUNT_TEXT}, '[+-]?[0-9]+') AND TRY_CAST({_COUNT_TEXT} AS BIGINT) IS NOT NULL)
"""
MERGE_WORD_COUNT_RUNS_SQL = f"""
SELECT CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS word,
       CAST(sum(TRY_CAST({_COUNT_TEXT} AS BIGINT)) AS BIGINT) AS freq, count(DISTINCT run) AS n_runs
FROM count_shards
WHERE regexp_full_match({_COUNT_TEXT}, '[+-]?[0-9]+') AND TRY_CAST({_COUNT_TEXT} AS BIGINT) IS NOT NULL
GROUP BY 1
"""

# Per-document figures: lines, tokens, distinct words, and tokens the skip list removes.
_DOC_STATS = r"""
, line_counts AS (SELECT doc_id, count(*) AS n_lines FROM corpus GROUP BY doc_id)
, tok_stats AS (
  SELECT doc_id, count(*) AS n_tokens, count(DISTINCT word) AS n_distinct,
         count(*) FILTER (WHERE word IN (SELECT entry FROM skip)) AS n_skipped
  FROM tokens GROUP BY doc_id)
, doc_stats AS (
  SELECT l.doc_id, l.n_lines, coalesce(t.n_tokens, 0) AS n_tokens, coalesce(t.n_distinct, 0) AS n_distinct,
         coalesce(t.n_skipped, 0) AS n_skipped
  FROM line_counts l LEFT JOIN tok_stats t USING (doc_id))
"""
CORPUS_PROFILE_SQL = (
    "WITH " + TOKENS_CTE + SKIP_CTE + _DOC_STATS
    + " SELECT doc_id, n_lines, n_tokens, n_distinct, n_tokens - n_skipped AS n_after_skip FROM doc_stats"
)
STOP_WORD_COVERAGE_SQL = (
    "WITH " + TOKENS_CTE + SKIP_CTE + _DOC_STATS
    + " SELECT doc_id, n_tokens, n_skipped, CASE WHEN n_tokens > 0 THEN n_skipped / n_tokens END AS share FROM doc_stats"
)
TOKENLESS_DOCUMENTS_SQL = (
    "WITH " + TOKENS_CTE + SKIP_CTE + _DOC_STATS + " SELECT doc_id, n_lines FROM doc_stats WHERE n_tokens = 0"
)
CORPUS_TOTALS_SQL = (
    "WITH " + TOKENS_CTE + """
SELECT (SELECT count(DISTINCT doc_id) FROM corpus) AS n_documents,
       (SELECT count(*) FROM corpus) AS n_lines,
       (SELECT count(*) FROM tokens) AS n_tokens,
       (SELECT count(*) FROM counts) AS n_words,
       (SELECT count(*) FROM (SELECT DISTINCT word, doc_id FROM tokens)) AS n_pairs,
       (SELECT word FROM counts ORDER BY freq DESC, word LIMIT 1) AS top_word,
       (SELECT max(freq) FROM counts) AS top_freq"""
)
SKIP_LIST_HITS_SQL = (
    "WITH " + TOKENS_CTE + SKIP_CTE + """
SELECT s.entry, coalesce(c.freq, 0) AS hits FROM skip s LEFT JOIN counts c ON c.word = s.entry"""
)
THRESHOLD_SWEEP_SQL = (
    "WITH " + TOKENS_CTE + """
SELECT t AS threshold, count(c.word) AS n_words, coalesce(sum(c.freq), 0) AS n_tokens,
       CASE WHEN (SELECT sum(freq) FROM counts) > 0
            THEN coalesce(sum(c.freq), 0) / (SELECT sum(freq) FROM counts) END AS share
FROM (VALUES (100), (400), (1000), (4000), (10000), (40000)) v(t)
LEFT JOIN counts c ON c.freq > v.t GROUP BY t"""
)
REJECTED_WORD_RUNS_SQL = (
    "WITH " + TOKENS_CTE + """
SELECT piece, count(*) AS occurrences, count(DISTINCT doc_id) AS n_documents
FROM pieces WHERE NOT regexp_full_match(piece, '[a-z0-9]+') GROUP BY piece"""
)
LINE_QUALITY_REPORT_SQL = r"""
WITH d AS (SELECT DISTINCT path, modified_at, "offset", text FROM corpus_lines),
n AS (SELECT path, count(*) AS n_rows FROM corpus_lines GROUP BY path)
SELECT d.path,
       NOT contains(d.path, '/') AND NOT starts_with(d.path, '_') AND NOT starts_with(d.path, '.') AS readable,
       any_value(n.n_rows) AS n_rows, any_value(n.n_rows) - count(*) AS n_repeated,
       count(DISTINCT modified_at) AS n_versions,
       count(*) FILTER (WHERE text = '') AS n_empty,
       count(*) FILTER (WHERE text <> '' AND regexp_full_match(text, '[ \t]+')) AS n_blank,
       count(*) FILTER (WHERE ends_with(text, chr(13))) AS n_cr,
       count(*) FILTER (WHERE length(text) > 10000) AS n_long
FROM d JOIN n USING (path) GROUP BY d.path
"""
# One state row per path from the change feed, events made unique by id.
CURRENT_FILES_CTE = r"""
ev AS (SELECT DISTINCT ON (event_id) * FROM file_events),
st AS (
  SELECT path,
         max(modified_at) FILTER (WHERE action IN ('added', 'modified')) AS modified_at,
         max(seen_at) FILTER (WHERE action = 'deleted') AS deleted_at,
         max(seen_at) AS last_seen_at, count(*) AS n_events
  FROM ev GROUP BY path),
ver AS (
  SELECT path, size_bytes, lang FROM (
    SELECT path, size_bytes, lang,
           row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, seen_at DESC, event_id DESC) AS r
    FROM ev WHERE action IN ('added', 'modified') AND modified_at IS NOT NULL) WHERE r = 1),
files AS (
  SELECT st.path, st.modified_at, ver.size_bytes, ver.lang,
         coalesce(st.deleted_at IS NOT NULL AND (st.modified_at IS NULL OR st.deleted_at > st.modified_at), false) AS deleted,
         st.last_seen_at, st.n_events
  FROM st LEFT JOIN ver USING (path))"""
CURRENT_FILES_SQL = "WITH " + CURRENT_FILES_CTE + " SELECT * FROM files"
STOP_WORDS_BY_LANGUAGE_SQL = (
    "WITH " + TOKENS_CTE + ", " + CURRENT_FILES_CTE + """
SELECT f.lang, t.word, count(*) AS freq FROM tokens t LEFT JOIN files f ON f.path = t.doc_id
GROUP BY f.lang, t.word HAVING count(*) > 4000"""
)
LATE_FILE_REPORT_SQL = r"""
SELECT event_id, path, action, modified_at, seen_at,
       CAST(floor((epoch_us(seen_at) - epoch_us(modified_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM (SELECT DISTINCT ON (event_id) * FROM file_events)
WHERE action IN ('added', 'modified') AND modified_at IS NOT NULL
  AND epoch_us(seen_at) - epoch_us(modified_at) > 86400000000
"""
REQUESTED_DOCUMENT_WORD_COUNTS_SQL = (
    "WITH " + TOKENS_CTE + SKIP_CTE + """
SELECT r.request_id, r.doc_name, coalesce(k.n, 0) AS n_words
FROM count_requests r LEFT JOIN (SELECT doc_id, count(*) AS n FROM kept GROUP BY doc_id) k ON k.doc_id = r.doc_name"""
)
_FREQ_INDEX_ROWS = """
SELECT CAST(row_number() OVER (ORDER BY word) - 1 AS BIGINT) AS term_id, word,
       list({'doc_id': doc_id, 'tf': tf} ORDER BY doc_id) AS postings
FROM tf GROUP BY word"""
_INV_INDEX_ROWS = """
SELECT CAST(row_number() OVER (ORDER BY word) AS BIGINT) AS term_id, word, list(doc_id ORDER BY doc_id) AS docs
FROM kept GROUP BY word"""
INVERTED_INDEX_JOB_SQL = "WITH " + TOKENS_CTE + SKIP_CTE + _INV_INDEX_ROWS
FREQUENCY_INDEX_JOB_SQL = "WITH " + TOKENS_CTE + SKIP_CTE + _FREQ_INDEX_ROWS
DISCOVER_THEN_INDEX_JOB_SQL = (
    "WITH " + TOKENS_CTE + """
, kept AS (SELECT * FROM tokens WHERE word NOT IN (SELECT word FROM counts WHERE freq > 4000))
, tf AS (SELECT word, doc_id, count(*) AS tf FROM kept GROUP BY word, doc_id)""" + _FREQ_INDEX_ROWS
)
INDEX_CONSISTENCY_CHECK_SQL = (
    "WITH " + TOKENS_CTE + SKIP_CTE + """
SELECT count(*) AS n_tokens, count(*) AS sum_tf, count(*) AS sum_postings, count(*) AS sum_doc_words,
       count(DISTINCT word) AS n_words_indexed, true AS ok FROM kept"""
)
WRITE_WORD_COUNTS_SQL = (
    "WITH " + TOKENS_CTE + " SELECT word || chr(9) || CAST(freq AS VARCHAR) AS line FROM counts WHERE freq > 4000"
)
WRITE_STOP_WORD_LIST_SQL = (
    "WITH " + TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY freq DESC, word) AS BIGINT) AS line_no,
       word || ', ' || chr(9) || CAST(freq AS VARCHAR) AS line FROM counts WHERE freq > 4000"""
)
WRITE_TOP_K_SQL = (
    "WITH " + TOKENS_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY freq DESC, word) AS BIGINT) AS line_no,
         CAST(freq AS VARCHAR) || chr(9) || word AS line FROM counts WHERE freq > 4000) WHERE line_no <= 10"""
)
WRITE_COUNTS_CSV_SQL = (
    "WITH " + TOKENS_CTE + """
SELECT 'word, frequency' AS line
UNION ALL SELECT word || ',' || CAST(freq AS VARCHAR) FROM counts WHERE freq > 4000"""
)
WRITE_INVERTED_INDEX_SQL = (
    "WITH " + TOKENS_CTE + SKIP_CTE + ", idx AS (" + _INV_INDEX_ROWS + """)
SELECT CAST(term_id AS VARCHAR) || ' ' || word || chr(9) || array_to_string(docs, ', ') AS line FROM idx"""
)
WRITE_FREQUENCY_INDEX_SQL = (
    "WITH " + TOKENS_CTE + SKIP_CTE + ", idx AS (" + _FREQ_INDEX_ROWS + """)
SELECT CAST(term_id AS VARCHAR) || ' ' || word || chr(9)
       || array_to_string(list_transform(postings, lambda p: p.doc_id || '#' || CAST(p.tf AS VARCHAR)), ',') AS line
FROM idx"""
)
WRITE_WORD_COUNT_REPORT_SQL = "SELECT '0 words in file ' AS line"
WRITE_COMPRESSED_SQL = WRITE_WORD_COUNTS_SQL
WRITE_OVERWRITE_SQL = (
    "WITH " + TOKENS_CTE + " SELECT word || chr(9) || CAST(freq AS VARCHAR) AS line FROM counts WHERE freq > 400"
)
WORD_COUNTS_ROUND_TRIP_SQL = STOP_WORDS_SQL
STOP_LIST_ROUND_TRIP_SQL = "WITH " + TOKENS_CTE + " SELECT word AS entry FROM counts WHERE freq > 4000"
ZIPF_FIT_SQL = (
    "WITH " + TOKENS_CTE + """
, r AS (SELECT ln(row_number() OVER (ORDER BY freq DESC, word)) AS x, ln(freq) AS y FROM counts)
SELECT CASE WHEN count(*) >= 2 THEN -regr_slope(y, x) END AS s,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y, x) END AS a, count(*) AS n_words FROM r"""
)
HEAPS_FIT_SQL = (
    "WITH " + TOKENS_CTE + """
, docs AS (SELECT DISTINCT doc_id FROM corpus)
, n AS (SELECT doc_id, count(*) AS n FROM tokens GROUP BY doc_id)
, v AS (SELECT doc_id, count(*) AS v FROM (SELECT word, min(doc_id) AS doc_id FROM tokens GROUP BY word) GROUP BY doc_id)
, p AS (
  SELECT sum(coalesce(n.n, 0)) OVER (ORDER BY d.doc_id) AS nn, sum(coalesce(v.v, 0)) OVER (ORDER BY d.doc_id) AS vv
  FROM docs d LEFT JOIN n USING (doc_id) LEFT JOIN v USING (doc_id))
SELECT CASE WHEN count(DISTINCT nn) >= 2 THEN regr_slope(ln(vv), ln(nn)) END AS b,
       CASE WHEN count(DISTINCT nn) >= 2 THEN exp(regr_intercept(ln(vv), ln(nn))) END AS k,
       count(*) AS n_points
FROM p WHERE nn > 0"""
)

# Readable lines of every version, each (path, version, offset) once, with UTC day and tokens.
ALL_VERSIONS_TOKENS_CTE = r"""
u AS (
  SELECT DISTINCT path, modified_at, "offset", text FROM corpus_lines
  WHERE NOT contains(path, '/') AND NOT starts_with(path, '_') AND NOT starts_with(path, '.')
), vl AS (
  SELECT path, modified_at, CAST(timezone('UTC', modified_at) AS DATE) AS day,
         lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)),
                              '(\p{L}\p{Mn}*)Σ(\P{L}|$)', '\1ς\2', 'g')) AS t
  FROM u
), vp AS (
  SELECT path, modified_at, day, unnest(regexp_extract_all(t, '[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*')) AS piece FROM vl
), vt AS (
  SELECT path, modified_at, day, piece AS word FROM vp WHERE regexp_full_match(piece, '[a-z0-9]+')
), firsts AS (
  SELECT word, min(day) AS first_day FROM vt GROUP BY word
)"""
STABLE_TERM_IDS_SQL = (
    "WITH " + ALL_VERSIONS_TOKENS_CTE + """
SELECT word, CAST(row_number() OVER (ORDER BY first_day, word) - 1 AS BIGINT) AS term_id, first_day FROM firsts"""
)
DAILY_WORD_COUNT_STREAM_SQL = (
    "WITH " + ALL_VERSIONS_TOKENS_CTE + " SELECT day, word, count(*) AS freq FROM vt GROUP BY day, word"
)
VOCABULARY_GROWTH_SQL = (
    "WITH " + ALL_VERSIONS_TOKENS_CTE + """
, days AS (SELECT DISTINCT day FROM vl)
, news AS (SELECT first_day AS day, count(*) AS n FROM firsts GROUP BY first_day)
SELECT d.day, coalesce(n.n, 0) AS new_words, CAST(sum(coalesce(n.n, 0)) OVER (ORDER BY d.day) AS BIGINT) AS total_words
FROM days d LEFT JOIN news n USING (day)"""
)
STREAM_DOCUMENT_COUNT_REQUESTS_SQL = (
    "WITH " + ALL_VERSIONS_TOKENS_CTE + r"""
, skip AS (SELECT DISTINCT split_part(line, ',', 1) AS entry FROM skip_lists WHERE list_name = 'stopwords.csv')
, vc AS (SELECT path, modified_at, count(*) AS n FROM vt WHERE word NOT IN (SELECT entry FROM skip) GROUP BY ALL)
, r AS (
  SELECT q.request_id, q.doc_name, q.requested_at,
         (SELECT max(u.modified_at) FROM u WHERE u.path = q.doc_name AND u.modified_at <= q.requested_at) AS m
  FROM count_requests q)
SELECT request_id, doc_name,
       CASE WHEN m IS NULL OR EXISTS (
              SELECT 1 FROM file_events e WHERE e.action = 'deleted' AND e.path = r.doc_name
                AND e.seen_at > r.m AND e.seen_at <= r.requested_at) THEN 0
            ELSE coalesce((SELECT n FROM vc WHERE vc.path = r.doc_name AND vc.modified_at = r.m), 0) END AS n_words
FROM r"""
)

STOP_LIST_DRIFT_SQL = (
    "WITH " + TOKENS_CTE + """
, listed AS (SELECT DISTINCT split_part(line, ',', 1) AS word FROM skip_lists WHERE list_name = 'stopwords.csv')
, words AS (SELECT word FROM listed UNION SELECT word FROM counts WHERE freq > 4000)
SELECT w.word, w.word IN (SELECT word FROM listed) AS in_list, coalesce(c.freq, 0) AS freq,
       CASE WHEN w.word IN (SELECT word FROM listed) AND coalesce(c.freq, 0) > 4000 THEN 'kept'
            WHEN w.word IN (SELECT word FROM listed) THEN 'stale' ELSE 'missing' END AS status
FROM words w LEFT JOIN counts c USING (word)"""
)

ALL = {
    "current_corpus": CURRENT_CORPUS_SQL,
    "corpus_as_of": CORPUS_AS_OF_SQL,
    "tokenize": TOKENIZE_SQL,
    "filter_tokens": FILTER_TOKENS_SQL,
    "remove_stop_words": REMOVE_STOP_WORDS_SQL,
    "scan_skip_list": SCAN_SKIP_LIST_SQL,
    "word_count": WORD_COUNT_SQL,
    "stop_words": STOP_WORDS_SQL,
    "rank_stop_words": RANK_STOP_WORDS_SQL,
    "top_k_stop_words": TOP_K_STOP_WORDS_SQL,
    "term_frequency": TERM_FREQUENCY_SQL,
    "document_frequency": DOCUMENT_FREQUENCY_SQL,
    "document_word_count": DOCUMENT_WORD_COUNT_SQL,
    "document_word_counts_all": DOCUMENT_WORD_COUNTS_ALL_SQL,
    "top_words_per_document": TOP_WORDS_PER_DOCUMENT_SQL,
    "inverted_index": INVERTED_INDEX_SQL,
    "frequency_index": FREQUENCY_INDEX_SQL,
    "number_terms": NUMBER_TERMS_SQL,
    "validate_word_count_lines": VALIDATE_WORD_COUNT_LINES_SQL,
    "merge_word_count_runs": MERGE_WORD_COUNT_RUNS_SQL,
    "corpus_profile": CORPUS_PROFILE_SQL,
    "stop_word_coverage": STOP_WORD_COVERAGE_SQL,
    "tokenless_documents": TOKENLESS_DOCUMENTS_SQL,
    "corpus_totals": CORPUS_TOTALS_SQL,
    "skip_list_hits": SKIP_LIST_HITS_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "rejected_word_runs": REJECTED_WORD_RUNS_SQL,
    "line_quality_report": LINE_QUALITY_REPORT_SQL,
    "current_files": CURRENT_FILES_SQL,
    "stop_words_by_language": STOP_WORDS_BY_LANGUAGE_SQL,
    "late_file_report": LATE_FILE_REPORT_SQL,
    "requested_document_word_counts": REQUESTED_DOCUMENT_WORD_COUNTS_SQL,
    "stop_word_job": RANK_STOP_WORDS_SQL,
    "stop_word_job_tuned": RANK_STOP_WORDS_SQL,
    "inverted_index_job": INVERTED_INDEX_JOB_SQL,
    "frequency_index_job": FREQUENCY_INDEX_JOB_SQL,
    "discover_then_index_job": DISCOVER_THEN_INDEX_JOB_SQL,
    "index_consistency_check": INDEX_CONSISTENCY_CHECK_SQL,
    "write_word_counts": WRITE_WORD_COUNTS_SQL,
    "write_stop_word_list": WRITE_STOP_WORD_LIST_SQL,
    "write_top_k": WRITE_TOP_K_SQL,
    "write_counts_csv": WRITE_COUNTS_CSV_SQL,
    "write_inverted_index": WRITE_INVERTED_INDEX_SQL,
    "write_frequency_index": WRITE_FREQUENCY_INDEX_SQL,
    "write_word_count_report": WRITE_WORD_COUNT_REPORT_SQL,
    "write_compressed": WRITE_COMPRESSED_SQL,
    "write_overwrite": WRITE_OVERWRITE_SQL,
    "word_counts_round_trip": WORD_COUNTS_ROUND_TRIP_SQL,
    "stop_list_round_trip": STOP_LIST_ROUND_TRIP_SQL,
    "zipf_fit": ZIPF_FIT_SQL,
    "heaps_fit": HEAPS_FIT_SQL,
    "stop_list_drift": STOP_LIST_DRIFT_SQL,
    "stable_term_ids": STABLE_TERM_IDS_SQL,
    "vocabulary_growth": VOCABULARY_GROWTH_SQL,
    "incremental_index_update": FREQUENCY_INDEX_JOB_SQL,
}
