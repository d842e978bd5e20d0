SELECT doc_id, if(json_type(j, '$.id') = 'VARCHAR', j ->> 'id', NULL) AS id,
       if(json_type(j, '$.name') = 'VARCHAR', j ->> 'name', NULL) AS name,
       if(strftime(try_cast(j ->> 'moment' AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') = (j ->> 'moment'),
          try_cast(j ->> 'moment' AS TIMESTAMP), NULL) AS moment,
       if(json_type(j, '$.sum') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(j ->> 'sum' AS DOUBLE), NULL) AS amount,
       if(json_type(j, '$.agent.meta.href') = 'VARCHAR', j ->> '$.agent.meta.href', NULL) AS agent_href
FROM whole_docs
WHERE entity_type = 'customerorder' AND (j -> 'applicable')::VARCHAR = 'true'
