"""DuckDB SQL reference implementations of the corpus queries, limited to outputs that need no model."""

_WORDS_CTE = r"""
words AS (SELECT doc_id, source, coalesce(text, '') AS text,
                 regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM words)"""


def _windows_sql(width: int, word_expr: str = "word") -> str:
    """Build SQL for the sliding window of up to ``width`` words starting at each position."""
    return f"""
SELECT doc_id, place, n, word, string_agg({word_expr}, ' ') OVER (
    PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS run
FROM places"""


def _repeat_coverage_sql(width: int, partition_by: str) -> str:
    """Build SQL that flags words covered by a window that occurs more than once in its ``partition_by`` group."""
    return f"""
SELECT doc_id, place, word, bool_or(repeats) OVER (
    PARTITION BY doc_id ORDER BY place ROWS {width - 1} PRECEDING) AS is_covered
FROM (SELECT *, place + {width - 1} <= n AND count(*) OVER (PARTITION BY {partition_by}) > 1 AS repeats
      FROM ({_windows_sql(width)}))"""


WINDOW_DEDUP = f"""
WITH {_WORDS_CTE}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_covered) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_covered), '')) AS kept_sha256
FROM documents LEFT JOIN ({_repeat_coverage_sql(35, "run")}) USING (doc_id)
GROUP BY doc_id"""

_LOWERCASE_WORD_SQL = (
    "translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATES = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS (SELECT DISTINCT doc_id, run FROM ({_windows_sql(4, _LOWERCASE_WORD_SQL)}) WHERE place = 1 OR place + 3 <= n),
sizes AS (SELECT doc_id, count(run) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
           FROM shingles a JOIN shingles b USING (run) GROUP BY ALL),
links AS (SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
          WHERE 100 * common >= 80 * (x.size + y.size - common)),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, size"""

BASE_COUNTS = rf"""
WITH {_WORDS_CTE},
repeats AS (SELECT doc_id, count(*) FILTER (is_covered) AS n FROM ({_repeat_coverage_sql(8, "doc_id, run")}) GROUP BY doc_id),
lines AS (SELECT doc_id, count(*) - count(DISTINCT line) AS n
          FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM words)
          WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(lines.n, 0) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM words LEFT JOIN lines USING (doc_id) LEFT JOIN repeats USING (doc_id)"""
