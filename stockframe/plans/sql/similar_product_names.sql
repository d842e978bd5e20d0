WITH words AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size
    FROM (SELECT DISTINCT id, unnest(regexp_extract_all(lower(name), '[^ \t\n\v\f\r]+')) AS word
          FROM newest_items WHERE item_type = 'product')
)
SELECT a.id AS id_a, b.id AS id_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM words a JOIN words b ON a.word = b.word AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
