"""DuckDB equivalents of the corpus queries, limited to the columns that plain SQL can express."""

PAGE_REVISITS = """
SELECT page_id, strlen(payload) AS payload_bytes,
       if(page_id < max(page_id) OVER same, 'revisit', 'response') AS record_type,
       nullif(max(page_id) OVER same, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages) WINDOW same AS (PARTITION BY payload)
"""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

BASE_LICENCE_PHRASES = rf"""
WITH texts AS (
    SELECT doc_id,
           regexp_extract_all({_ASCII_LOWER.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS following
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
),
found AS (
    SELECT doc_id, place, label FROM places JOIN (
        VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'), ('cc by nc ', 'cc-by-nc')
    ) phrases (phrase, label) ON starts_with(following, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""

MATCHING_URL_RULES = f"""
WITH parts AS (
    SELECT page_id, {_ASCII_LOWER.format("regexp_extract(rest, '^[^/?#]*')")} AS host,
           split_part(split_part(substr(rest, length(host) + 1), '?', 1), '#', 1) AS path
    FROM (SELECT page_id, if(contains(url, '://'), substr(url, strpos(url, '://') + 3), '') AS rest FROM pages)
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/')
) rules (domain, prefix) ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY ALL
"""

SOURCE_SIZES = r"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)
"""
