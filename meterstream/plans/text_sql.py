"""Reference SQL (DuckDB dialect) for text queries, used to test the Spark jobs.

The table ``text_frames`` is a view. Tokens follow the word rule: split at
runs of characters outside ASCII [A-Za-z0-9_], drop trailing empty tokens,
keep a leading empty token only when the line is empty or has a word
character.
"""

_LINES = """
lines AS (
    SELECT "partition", "offset",
           CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key,
           decode(value) AS line
    FROM text_frames WHERE value IS NOT NULL
)"""


def _tokens(line_expr: str) -> str:
    return f"""
split AS (
    SELECT *, regexp_split_to_array({line_expr}, '[^A-Za-z0-9_]+') AS parts,
           {line_expr} = '' OR regexp_matches({line_expr}, '[A-Za-z0-9_]') AS keep_first
    FROM lines
),
tokens AS (
    SELECT "partition", "offset", key, (i - 1)::INTEGER AS pos, parts[i] AS word
    FROM split, range(1, len(parts) + 1) r(i)
    WHERE parts[i] <> '' OR (i = 1 AND keep_first)
)"""


# Lower-cased word histogram.
WORD_COUNT = f"""WITH {_LINES}, {_tokens("lower(line)")}
SELECT word, count(*) AS count FROM tokens GROUP BY word"""

# One row per token, case kept, with the line's key.
LINE_SPLIT = f"""WITH {_LINES}, {_tokens("line")}
SELECT "partition", "offset", pos, key, word FROM tokens"""

# Frames per exact line text.
COUNT_BY_VALUE = f"""WITH {_LINES}
SELECT line, count(*) AS count FROM lines GROUP BY line"""

# The 100 most frequent lower-cased words, ties by word.
TOP_WORDS = f"""WITH {_LINES}, {_tokens("lower(line)")},
counts AS (SELECT word, count(*) AS count FROM tokens GROUP BY word)
SELECT (row_number() OVER (ORDER BY count DESC, word::BLOB ASC))::INTEGER AS rank, word, count
FROM counts ORDER BY count DESC, word::BLOB ASC LIMIT 100"""

# One row per lower-cased token occurrence, position kept.
EXPLODE_TOKENS = f"""WITH {_LINES}, {_tokens("lower(line)")}
SELECT "partition", "offset", pos, word FROM tokens"""

# Every text frame's key and line as text, with position and broker time.
SOURCE_TEXT = """SELECT CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key,
       CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value,
       "partition", "offset", epoch_us("timestamp") // 1000 AS broker_ms
FROM text_frames"""
