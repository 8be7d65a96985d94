WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS text_no,
        doc_id,
        item_id,
        is_item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT item_id::VARCHAR AS item_id, text, true AS is_item FROM benchmark
    )
),
words AS (
    SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
),
widths AS (SELECT DISTINCT least(n_words, 10) AS width FROM words WHERE is_item),
phrases AS MATERIALIZED (
    SELECT
        *,
        string_agg(word, ' ') OVER (
            PARTITION BY text_no, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
        ) AS phrase
    FROM words, widths
    WHERE NOT is_item OR width = least(n_words, 10)
    QUALIFY place + width <= n_words
),
occurrences AS MATERIALIZED (
    SELECT doc.doc_id, doc.place, doc.width, item.item_id, item.text_no, doc.place - item.place AS shift
    FROM phrases doc JOIN phrases item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM occurrences)
    GROUP BY doc_id
),
-- Windows that follow each other in both the document and the item make one match.
matches AS (
    SELECT doc_id, min(place) AS first_word, max(place + width) - min(place) AS n_words
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY doc_id, text_no, shift ORDER BY place) AS run
        FROM occurrences
    )
    GROUP BY doc_id, text_no, shift, run
),
longest AS (FROM matches QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY n_words DESC, first_word) = 1)
SELECT
    doc_id,
    len(texts.words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated,
    first_word AS longest_match_start,
    coalesce(longest.n_words, 0) AS longest_match_words
FROM texts LEFT JOIN hits USING (doc_id) LEFT JOIN longest USING (doc_id)
WHERE NOT is_item
