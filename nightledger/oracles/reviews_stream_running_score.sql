-- Per-listing review totals over all reviews with an id.
SELECT listing_id, count(*) AS review_rows, count(review_score) AS scored_reviews,
       avg(review_score) AS avg_score, max(review_date) AS latest_review_date
FROM generated_reviews WHERE id IS NOT NULL GROUP BY listing_id
