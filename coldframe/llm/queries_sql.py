"""Reference DuckDB SQL for the corpus query columns that do not depend on a model.

These queries compare all pairs by brute force instead of reimplementing the operators' algorithms,
so they are only suitable for small tables.
"""

import string

# The base32 alphabet (RFC 4648).
_BASE32 = string.ascii_uppercase + "234567"


def _lowercase_sql(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _word_ngram_ctes(pattern: str, n_words: int) -> str:
    """Build CTEs ``numbered`` (documents) and ``runs`` (up to ``n_words`` words per position)."""
    words_sql = (
        f"""regexp_extract_all({_lowercase_sql("coalesce(text, '')")}, '{pattern}')"""
    )
    ngram_sql = ", ".join(f"lead(word, {n}) OVER in_order" for n in range(n_words))
    return f"""
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {words_sql} AS words, len(words) AS n_words
    FROM documents),
runs AS (
    SELECT row_no, place, n_words - place AS n_left, concat_ws(' ', {ngram_sql}) AS run
    FROM (SELECT row_no, n_words, unnest(words) AS word, unnest(range(n_words)) AS place
          FROM numbered)
    WINDOW in_order AS (PARTITION BY row_no ORDER BY place))"""


MATCHING_URL_RULES = f"""
WITH rules(domain, start) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'),
           ('com', '/fr/'), ('com', '/de/')),
parts AS (
    SELECT page_id, if(contains(url, '://'), url[instr(url, '://') + 3:], '') AS rest,
           split_part(split_part(rest, '#', 1), '?', 1) AS address,
           {_lowercase_sql("split_part(address, '/', 1)")} AS host, address[length(host) + 1:] AS path
    FROM pages)
SELECT page_id, host, path, (
    SELECT arg_max(domain || start, length(domain || start)) FROM rules
    WHERE (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, start)) AS rule
FROM parts
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE {_word_ngram_ctes("[^[:space:]]+", 3)},
shingles AS (SELECT DISTINCT row_no, run FROM runs WHERE place = 0 OR n_left >= 3),
sizes AS (
    SELECT row_no, doc_id, count(run) AS n_shingles
    FROM numbered LEFT JOIN shingles USING (row_no) GROUP BY ALL),
shared AS (
    SELECT a.row_no AS a_no, b.row_no AS b_no, count(*) AS n
    FROM shingles a JOIN shingles b USING (run) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a.doc_id AS near, b.doc_id AS far
    FROM shared JOIN sizes a ON a.row_no = a_no JOIN sizes b ON b.row_no = b_no
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, far FROM reach JOIN links ON other = near),
components AS (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY ALL)
SELECT doc_id, n_shingles, component_id FROM sizes LEFT JOIN components USING (doc_id)
"""

BASE_LICENSE_MATCHES = f"""
WITH {_word_ngram_ctes("[^ [:cntrl:][:punct:]]+", 4)},
phrases(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
           ('cc by', 'cc-by'), ('mit license', 'mit')),
places AS (FROM runs JOIN phrases ON starts_with(run || ' ', phrase || ' '))
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM numbered LEFT JOIN places USING (row_no) GROUP BY row_no, doc_id, n_words
"""

RESPONSES_AND_REVISITS = f"""
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
grouped AS (
    SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS largest,
           page_id IS DISTINCT FROM max(page_id) OVER (PARTITION BY payload) AS is_revisit
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr('{_BASE32}', bits[n:n + 4]::BIT::INTEGER + 1, 1)
                        FOR n IN range(1, 160, 5)], '') AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, largest, NULL) AS refers_to
FROM grouped
"""
