-- Distinct non-null values outside the accepted sets, with row counts.
SELECT 'listing_calendar' AS relation, 'available' AS column_name, CAST(available AS VARCHAR) AS value, count(*) AS occurrences
FROM listing_calendar WHERE available IS NOT NULL AND available NOT IN (true, false) GROUP BY available
UNION ALL
SELECT 'generated_reviews', 'review_score', CAST(review_score AS VARCHAR), count(*)
FROM generated_reviews WHERE review_score IS NOT NULL AND review_score NOT IN (1, 2, 3, 4, 5) GROUP BY review_score
