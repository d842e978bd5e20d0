WITH posted AS (
    SELECT j ->> '$.agent.meta.href' AS agent_href, try_cast(j ->> 'moment' AS TIMESTAMP)::DATE AS posting_date,
           amount, entity_type IN ('demand', 'purchasereturn', 'paymentout') AS is_debit
    FROM latest_docs
    WHERE (is_debit OR entity_type IN ('supply', 'salesreturn', 'paymentin'))
      AND confirmed AND amount IS NOT NULL AND json_type(j, '$.agent.meta.href') = 'VARCHAR'
      AND strftime(try_cast(j ->> 'moment' AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%g') = (j ->> 'moment')
),
days AS (
    SELECT agent_href, posting_date, count(*) AS postings,
           sum(if(is_debit, amount, 0)) AS debit, sum(if(is_debit, 0, amount)) AS credit
    FROM posted GROUP BY ALL
)
SELECT days.*, if(json_type(j, '$.name') = 'VARCHAR', j ->> 'name', NULL) AS agent_name,
       sum(debit - credit) OVER (PARTITION BY agent_href ORDER BY posting_date) AS balance
FROM days LEFT JOIN latest_docs ON entity_type = 'counterparty' AND id = string_split(agent_href, '/')[-1]
