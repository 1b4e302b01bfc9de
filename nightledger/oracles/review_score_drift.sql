-- The mean to date of each night as a range join, then its spread within the month.
WITH nights AS (SELECT DISTINCT listing_id, date FROM listing_calendar),
scores AS (
    SELECT n.listing_id, n.date, avg(r.review_score) AS score
    FROM nights n JOIN generated_reviews r ON r.listing_id = n.listing_id AND r.review_date <= n.date
    WHERE r.id IS NOT NULL AND r.review_score IS NOT NULL
    GROUP BY n.listing_id, n.date
)
SELECT listing_id, CAST(date_trunc('month', date) AS DATE) AS month, arg_min(score, date) AS first_score,
       arg_max(score, date) AS last_score, min(score) AS lowest_score, max(score) AS highest_score
FROM scores GROUP BY ALL HAVING max(score) - min(score) > 0.25 + 1e-9
