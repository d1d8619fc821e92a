WITH RECURSIVE nodes(id, created_at, path, node) AS (
    SELECT id, created_at, NULL::VARCHAR, supporting_information::JSON
    FROM payment_decisions
    WHERE json_valid(supporting_information)
    UNION ALL
    SELECT id, created_at, concat_ws('.', path, unnest(json_keys(node))), unnest(json_extract(node, '$.*'))
    FROM nodes
    WHERE json_type(node) = 'OBJECT'
)
SELECT path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS json_type,
       count(DISTINCT id) AS decisions, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM nodes
WHERE path IS NOT NULL
GROUP BY ALL
