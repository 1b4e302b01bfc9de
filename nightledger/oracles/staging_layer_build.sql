-- The 24 source and staging checks.
WITH stg_listings AS (
SELECT id AS listing_id, name AS listing_name, host_id, host_name, host_since, host_location,
       host_verifications, neighborhood, property_type, room_type, accommodates, bathrooms_text, bedrooms, beds,
       amenities AS amenities_raw, price AS base_price, number_of_reviews, first_review AS first_review_date,
       last_review AS last_review_date, CAST(review_scores_rating AS DECIMAL(38, 9)) AS review_score_rating
FROM listings
),
stg_calendar AS (
SELECT listing_id, date, available AS is_available, reservation_id, price AS nightly_price,
       minimum_nights, maximum_nights
FROM listing_calendar
),
stg_generated_reviews AS (SELECT id AS review_id, listing_id, review_score, review_date FROM generated_reviews WHERE id IS NOT NULL),
stg_amenities_changelog AS (SELECT listing_id, change_at, amenities AS amenities_json FROM amenities_changelog)
SELECT 'staging' AS layer, 'listings' AS relation, 'not_null' AS check_name, 'id' AS columns, count(*) FILTER (WHERE id IS NULL) AS failures FROM listings
UNION ALL
SELECT 'staging' AS layer, 'listings' AS relation, 'not_null' AS check_name, 'host_id' AS columns, count(*) FILTER (WHERE host_id IS NULL) AS failures FROM listings
UNION ALL
SELECT 'staging', 'listings', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM listings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL
SELECT 'staging' AS layer, 'listing_calendar' AS relation, 'not_null' AS check_name, 'listing_id' AS columns, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM listing_calendar
UNION ALL
SELECT 'staging' AS layer, 'listing_calendar' AS relation, 'not_null' AS check_name, 'date' AS columns, count(*) FILTER (WHERE date IS NULL) AS failures FROM listing_calendar
UNION ALL
SELECT 'staging', 'listing_calendar', 'accepted_values', 'available', (SELECT count(DISTINCT available) FROM listing_calendar WHERE available IS NOT NULL AND available NOT IN (true, false))
UNION ALL
SELECT 'staging', 'listing_calendar', 'relationships', 'listing_id', (SELECT count(*) FROM listing_calendar c WHERE c.listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = c.listing_id))
UNION ALL
SELECT 'staging' AS layer, 'generated_reviews' AS relation, 'not_null' AS check_name, 'listing_id' AS columns, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM generated_reviews
UNION ALL
SELECT 'staging', 'generated_reviews', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM generated_reviews WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL
SELECT 'staging', 'generated_reviews', 'accepted_values', 'review_score', (SELECT count(DISTINCT review_score) FROM generated_reviews WHERE review_score IS NOT NULL AND review_score NOT IN (1, 2, 3, 4, 5))
UNION ALL
SELECT 'staging', 'generated_reviews', 'relationships', 'listing_id', (SELECT count(*) FROM generated_reviews c WHERE c.listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = c.listing_id))
UNION ALL
SELECT 'staging' AS layer, 'amenities_changelog' AS relation, 'not_null' AS check_name, 'listing_id' AS columns, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM amenities_changelog
UNION ALL
SELECT 'staging' AS layer, 'amenities_changelog' AS relation, 'not_null' AS check_name, 'change_at' AS columns, count(*) FILTER (WHERE change_at IS NULL) AS failures FROM amenities_changelog
UNION ALL
SELECT 'staging', 'amenities_changelog', 'relationships', 'listing_id', (SELECT count(*) FROM amenities_changelog c WHERE c.listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = c.listing_id))
UNION ALL
SELECT 'staging' AS layer, 'stg_listings' AS relation, 'not_null' AS check_name, 'listing_id' AS columns, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM stg_listings
UNION ALL
SELECT 'staging' AS layer, 'stg_listings' AS relation, 'not_null' AS check_name, 'host_id' AS columns, count(*) FILTER (WHERE host_id IS NULL) AS failures FROM stg_listings
UNION ALL
SELECT 'staging', 'stg_listings', 'unique', 'listing_id', (SELECT count(*) FROM (SELECT listing_id FROM stg_listings WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1))
UNION ALL
SELECT 'staging' AS layer, 'stg_calendar' AS relation, 'not_null' AS check_name, 'listing_id' AS columns, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM stg_calendar
UNION ALL
SELECT 'staging' AS layer, 'stg_calendar' AS relation, 'not_null' AS check_name, 'date' AS columns, count(*) FILTER (WHERE date IS NULL) AS failures FROM stg_calendar
UNION ALL
SELECT 'staging', 'stg_calendar', 'accepted_values', 'is_available', (SELECT count(DISTINCT is_available) FROM stg_calendar WHERE is_available IS NOT NULL AND is_available NOT IN (true, false))
UNION ALL
SELECT 'staging', 'stg_generated_reviews', 'unique', 'review_id', (SELECT count(*) FROM (SELECT review_id FROM stg_generated_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1))
UNION ALL
SELECT 'staging', 'stg_generated_reviews', 'accepted_values', 'review_score', (SELECT count(DISTINCT review_score) FROM stg_generated_reviews WHERE review_score IS NOT NULL AND review_score NOT IN (1, 2, 3, 4, 5))
UNION ALL
SELECT 'staging' AS layer, 'stg_amenities_changelog' AS relation, 'not_null' AS check_name, 'listing_id' AS columns, count(*) FILTER (WHERE listing_id IS NULL) AS failures FROM stg_amenities_changelog
UNION ALL
SELECT 'staging' AS layer, 'stg_amenities_changelog' AS relation, 'not_null' AS check_name, 'change_at' AS columns, count(*) FILTER (WHERE change_at IS NULL) AS failures FROM stg_amenities_changelog
