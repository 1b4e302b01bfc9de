-- Review rows and mean score per listing and review day.
SELECT listing_id, review_date, count(*) AS review_rows, avg(review_score) AS avg_review_score
FROM generated_reviews WHERE id IS NOT NULL
GROUP BY listing_id, review_date
