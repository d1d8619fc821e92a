WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS n
    FROM documents
),
filled AS (
    SELECT doc_id, n, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS line,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
           row_number() OVER (PARTITION BY doc_id ORDER BY n) AS place
    FROM lines WHERE words > 0
),
runs AS (
    SELECT doc_id, min(n) AS first_line, max(n) AS last_line, list(line ORDER BY n) AS content
    FROM filled, range(1, 4) lengths(length), range(3) steps(step)
    WHERE step < length
    GROUP BY doc_id, place - step, length
    HAVING count(*) = length AND (length = 3 OR sum(words) >= 50)
),
later AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1),
doomed AS (SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS n, true AS goes FROM later),
shortened AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (goes IS NULL), '') AS text, count(goes) AS n
    FROM lines LEFT JOIN doomed USING (doc_id, n) GROUP BY doc_id
)
SELECT doc_id, shortened.text, coalesce(n, 0) AS n_lines_removed FROM documents LEFT JOIN shortened USING (doc_id)
