-- Typed, renamed reviews that have an id.
SELECT id AS review_id, listing_id, review_score, review_date FROM generated_reviews WHERE id IS NOT NULL
