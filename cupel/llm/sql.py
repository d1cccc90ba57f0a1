"""Independent DuckDB SQL reference implementations of selected corpus queries, used in tests."""

# Computes the text metrics for the base quality policy and whether each document fails it.
BASE_MEASUREMENTS_SQL = r"""
    WITH parts AS (
        SELECT doc_id, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
               [l FOR l IN string_split(content, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
                   AS lines,
               len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols
        FROM (SELECT doc_id, coalesce(text, '') AS content FROM documents)
    ), windows AS (
        SELECT doc_id, place,
               word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS trio
        FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts)
        WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    ), covered AS (
        SELECT DISTINCT doc_id, unnest([place, place + 1, place + 2])
        FROM (FROM windows QUALIFY count(trio) OVER (PARTITION BY doc_id, trio) > 1)
    )
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(places, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM parts LEFT JOIN (SELECT doc_id, count(*) AS places FROM covered GROUP BY ALL)
    USING (doc_id)
"""

# Bytes are represented as hex digit pairs because a span boundary can split a multibyte character.
REPEATED_BYTES_SQL = """
    WITH bytes AS (
        SELECT doc_id, unnest(pairs) AS byte, unnest(range(len(pairs))) AS place
        FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS pairs FROM documents)
    ), windows AS (
        SELECT *, string_agg(byte, '') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS ahead
        FROM bytes
    ), judged AS (
        SELECT doc_id, place, byte,
               length(ahead) = 100 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS is_repeat
        FROM windows
    ), marked AS (
        SELECT *, bool_or(is_repeat) OVER (
            PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
        FROM judged
    )
    SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed,
           count(*) FILTER (gone AND NOT after_gone) AS n_spans,
           sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
               AS kept_sha256
    FROM documents LEFT JOIN (
        SELECT *, lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS after_gone
        FROM marked
    ) USING (doc_id)
    GROUP BY doc_id
"""

ARCHIVE_RECORDS_SQL = """
    SELECT page_id, octet_length(payload) AS payload_bytes,
           array_to_string([
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || five)::INT + 1]
               FOR five IN regexp_extract_all(unhex(sha1(payload))::BIT::VARCHAR, '.....')
           ], '') AS payload_digest,
           if(first_id = page_id, 'response', 'revisit') AS record_type,
           nullif(first_id, page_id) AS refers_to
    FROM (
        SELECT page_id, encode(coalesce(html, '')) AS payload,
               min(page_id) OVER (PARTITION BY payload) AS first_id
        FROM pages
    )
"""
