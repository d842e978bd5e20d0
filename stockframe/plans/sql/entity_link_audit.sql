WITH addresses AS (
    SELECT j ->> '$.meta.href' AS href FROM whole_docs WHERE json_type(j, '$.meta.href') = 'VARCHAR'
),
mentions AS (
    SELECT entity_type, field, value ->> '$.meta.href' AS target FROM doc_entries
    WHERE json_type(value, '$.meta.href') = 'VARCHAR'
)
SELECT entity_type, field, count(*) AS links, count(DISTINCT target) AS targets,
       count(*) FILTER (dangles) AS dangling_links, count(DISTINCT target) FILTER (dangles) AS dangling_targets
FROM (SELECT *, target NOT IN (FROM addresses) AS dangles FROM mentions)
GROUP BY ALL
