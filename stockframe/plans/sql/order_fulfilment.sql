WITH kept AS (
    SELECT entity_type, id, coalesce(amount, 0) AS amount,
           if(json_type(link) = 'VARCHAR', string_split(link ->> '$', '/')[-1], NULL) AS names
    FROM (
        SELECT *, j -> CASE WHEN entity_type IN ('demand', 'invoiceout') THEN '$.customerOrder.meta.href'
                            WHEN entity_type IN ('supply', 'invoicein') THEN '$.purchaseOrder.meta.href'
                            WHEN entity_type = 'salesreturn' THEN '$.demand.meta.href'
                            WHEN entity_type = 'purchasereturn' THEN '$.supply.meta.href'
                            WHEN entity_type = 'paymentin' THEN '$.invoiceOut.meta.href'
                            WHEN entity_type = 'paymentout' THEN '$.invoiceIn.meta.href' END AS link
        FROM latest_docs WHERE confirmed
    )
),
direct AS (
    SELECT if(entity_type IN ('demand', 'invoiceout'), 'customerorder', 'purchaseorder') AS order_type,
           names AS order_id, entity_type, id, amount
    FROM kept WHERE entity_type IN ('demand', 'invoiceout', 'supply', 'invoicein')
),
chained AS (
    FROM direct
    UNION ALL
    SELECT order_type, order_id, k.entity_type, k.id, k.amount
    FROM direct d JOIN kept k ON k.names = d.id
    WHERE (d.entity_type, k.entity_type) IN (('demand', 'salesreturn'), ('supply', 'purchasereturn'),
                                             ('invoiceout', 'paymentin'), ('invoicein', 'paymentout'))
)
SELECT o.entity_type, o.id, o.amount,
       coalesce(sum(c.amount) FILTER (c.entity_type IN ('demand', 'supply')), 0) AS delivered,
       coalesce(sum(c.amount) FILTER (c.entity_type LIKE '%return'), 0) AS returned,
       coalesce(sum(c.amount) FILTER (c.entity_type LIKE 'invoice%'), 0) AS invoiced,
       coalesce(sum(c.amount) FILTER (c.entity_type LIKE 'payment%'), 0) AS paid,
       count(c.id) AS documents
FROM kept o LEFT JOIN chained c ON c.order_type = o.entity_type AND c.order_id = o.id
WHERE o.entity_type IN ('customerorder', 'purchaseorder')
GROUP BY ALL
