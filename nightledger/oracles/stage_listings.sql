-- Typed, renamed listings.
SELECT id AS listing_id, name AS listing_name, host_id, host_name, host_since, host_location,
       host_verifications, neighborhood, property_type, room_type, accommodates, bathrooms_text, bedrooms, beds,
       amenities AS amenities_raw, price AS base_price, number_of_reviews, first_review AS first_review_date,
       last_review AS last_review_date, CAST(review_scores_rating AS DECIMAL(38, 9)) AS review_score_rating
FROM listings
