-- Strictly typed ids, host date and rating.
SELECT id AS listing_id, host_id, host_since, CAST(review_scores_rating AS DECIMAL(38, 9)) AS review_score_rating
FROM listings
