"""Brute-force DuckDB SQL reference implementations used to test the text queries."""

from parcelworks.llm.quality import STOP_WORDS

_LOWER_ASCII_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWERED_TEXT = _LOWER_ASCII_TEMPLATE.format("coalesce(text, '')")

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_TEXT}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 85 * (x.n + y.n - common.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
urls AS (
    SELECT page_id, row_number() OVER () AS line,
        {_LOWER_ASCII_TEMPLATE.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
    ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(rule) DESC) = 1
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS w, least(len(w), 13) AS n FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM items WHERE n > 0),
runs AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS run
    FROM docs, (SELECT DISTINCT n FROM items WHERE n > 0)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item, unnest(range(start, start + n)) AS word
        FROM runs JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(w), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
        [l FOR l IN string_split(t, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(w) - 3)) AS start,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, len(w) - 3)]) AS run
    FROM texts),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS word
        FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1))
    GROUP BY doc_id),
counts AS (
    SELECT doc_id, len(w) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len([x FOR x IN regexp_extract_all(lower(t), '[\pL\pN]+') IF x IN {STOP_WORDS}]) AS n_stops,
        len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•·][\s\v]')]) AS n_bullets,
        len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipses
    FROM texts LEFT JOIN repeats USING (doc_id)),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 10 THEN 'n_words' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 12 * n_words THEN 'mean_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbol_ratio' END,
        CASE WHEN n_words >= 50 AND 100 * n_stops < 3 * n_words THEN 'stop_word_ratio' END,
        CASE WHEN 5 * n_repeat_words > n_words THEN 'repeat_word_ratio' END,
        CASE WHEN 10 * n_dup_lines > 4 * n_lines THEN 'dup_line_ratio' END,
        CASE WHEN n_words >= 50 AND 10 * n_bullets > 9 * n_lines THEN 'bullet_line_ratio' END,
        CASE WHEN n_words >= 50 AND 10 * n_ellipses > 3 * n_lines THEN 'ellipsis_line_ratio' END
    ) AS failed_rules FROM counts)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 5 * n_repeat_words > n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM judged
"""

INFILLING_MANIFEST = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        [('0x' || substr(sha256('7:' || doc_id), i, 8))::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(lines[1:low], ''), '') AS head,
        coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(lines[high + 1:], ''), '') AS tail,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN whole
        WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        ELSE '<S>' || tail || '<P>' || head || '<M>' || middle END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""


def _assign_clusters_cte(iteration: int) -> str:
    return f"""
    assigned_{iteration} AS MATERIALIZED (
        SELECT vec_id, cluster, sum((value - centre) * (value - centre))::BIGINT AS distance
        FROM cells JOIN centroids_{iteration} USING (axis) GROUP BY vec_id, cluster
        QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)
    """


def _update_centroids_cte(iteration: int) -> str:
    return f"""
    centroids_{iteration + 1} AS MATERIALIZED (
        SELECT cluster, axis,
            coalesce((total - (total % size + size) % size) // size, centre) AS centre
        FROM centroids_{iteration} LEFT JOIN (
            SELECT cluster, axis, sum(value) AS total, count(*) AS size
            FROM cells JOIN assigned_{iteration} USING (vec_id) GROUP BY ALL) USING (cluster, axis))
    """


EMBEDDING_CLUSTERS = f"""
WITH kept AS (
    SELECT * FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), cells AS MATERIALIZED (
    SELECT vec_id, generate_subscripts(embedding, 1) AS axis,
        floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM kept
), centroids_0 AS (
    SELECT cluster, axis, value AS centre
    FROM cells JOIN (
        SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster
        FROM kept QUALIFY cluster < 16) USING (vec_id)
), {", ".join(f"{_assign_clusters_cte(iteration)}, {_update_centroids_cte(iteration)}" for iteration in range(3))}, {_assign_clusters_cte(3)}
SELECT vec_id, cluster, distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM assigned_3 JOIN (
    SELECT cluster, sha256(string_agg(centre, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids_3 GROUP BY cluster) USING (cluster)
"""
