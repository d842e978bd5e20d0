SELECT href, name, parent_href, row_number() OVER (PARTITION BY parent_href ORDER BY row_id) AS sibling_no,
       (SELECT count(*) FROM nodes c WHERE c.parent_href = n.href) AS child_count
FROM nodes n
