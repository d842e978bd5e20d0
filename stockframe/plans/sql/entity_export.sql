SELECT entity_type, doc_id, field,
       if(kind IN ('VARCHAR', 'BOOLEAN'), value ->> '$', NULL) AS text_value,
       if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(value AS DOUBLE), NULL) AS number_value,
       if(kind IN ('OBJECT', 'ARRAY'), value::VARCHAR, NULL) AS json_value
FROM doc_entries
WHERE kind <> 'NULL'
  AND entity_type IN ('product', 'productfolder', 'assortment', 'variant', 'customerorder', 'demand',
                      'salesreturn', 'invoiceout', 'paymentin', 'purchaseorder', 'supply', 'purchasereturn',
                      'invoicein', 'paymentout', 'organization', 'counterparty', 'store', 'project', 'employee')
