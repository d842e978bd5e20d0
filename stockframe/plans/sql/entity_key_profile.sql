SELECT entity_type, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS docs, count(*) / any_value(all_docs) AS share,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM doc_entries JOIN (SELECT entity_type, count(*) AS all_docs FROM whole_docs GROUP BY ALL) USING (entity_type)
GROUP BY ALL
