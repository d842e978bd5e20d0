WITH holdings AS (
    SELECT DISTINCT if(age = 1, 'new', 'old') AS side, id, unnest(things) AS serial FROM items_by_id WHERE age <= 2
),
moved AS (SELECT serial FROM holdings WHERE serial <> '' GROUP BY serial, id HAVING count(*) = 1),
placed AS (
    SELECT *, (sum(strlen(id) + 1) OVER (PARTITION BY serial, side ORDER BY id) - strlen(id) - 1)::BIGINT AS start
    FROM holdings SEMI JOIN moved USING (serial)
)
SELECT serial, side, greatest(min(start) - 1, 0) AS byte_offset,
       string_agg(if(start > 0, ',', '') || id, '' ORDER BY id) AS ids
FROM placed GROUP BY serial, side, start // 16384
