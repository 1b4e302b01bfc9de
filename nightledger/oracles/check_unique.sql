-- Repeated non-null values of declared-unique columns.
SELECT 'listings' AS relation, 'id' AS column_name, id AS value, count(*) AS occurrences
FROM listings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'generated_reviews', 'id', id, count(*) FROM generated_reviews WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
