-- Stated review counts and ratings against the review events.
WITH counted AS (
    SELECT listing_id, count(*) AS counted_reviews, avg(review_score) AS mean_score
    FROM generated_reviews WHERE id IS NOT NULL GROUP BY listing_id
)
SELECT l.id AS listing_id, l.number_of_reviews AS stated_reviews, l.review_scores_rating AS stated_rating,
       coalesce(c.counted_reviews, 0) AS counted_reviews, c.mean_score,
       coalesce(c.counted_reviews, 0) - l.number_of_reviews AS count_gap
FROM listings l LEFT JOIN counted c ON c.listing_id = l.id
