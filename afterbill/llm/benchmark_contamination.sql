WITH words AS (SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM lowered_documents),
items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w, least(len(w), 10) AS width
    FROM benchmark WHERE len(w) > 0
),
wanted AS (
    SELECT DISTINCT item, unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS s
    FROM items
),
offered AS (
    SELECT doc_id, width, unnest(range(1, len(w) - width + 2)) AS start,
           unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) AS s
    FROM words, (SELECT DISTINCT width FROM items)
),
hit AS (SELECT doc_id, item, unnest(range(start, start + width)) AS place FROM offered JOIN wanted USING (s))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM words) LEFT JOIN hit USING (doc_id)
GROUP BY doc_id, n_words
