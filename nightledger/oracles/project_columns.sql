-- The fourteen listing attributes the enriched calendar uses.
SELECT id AS listing_id, name AS listing_name, host_id, host_name, host_since, neighborhood, property_type,
       room_type, accommodates, bedrooms, beds, host_verifications, bathrooms_text, number_of_reviews
FROM listings
