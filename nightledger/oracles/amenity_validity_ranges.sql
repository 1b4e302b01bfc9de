-- Each change-log row as a validity range up to the listing's next greater instant.
SELECT c.listing_id, c.amenities AS amenities_json, c.change_at AS valid_from,
       (SELECT min(n.change_at) FROM amenities_changelog n
        WHERE n.listing_id = c.listing_id AND n.change_at > c.change_at) AS valid_to,
       (SELECT min(n.change_at) FROM amenities_changelog n
        WHERE n.listing_id = c.listing_id AND n.change_at > c.change_at) IS NULL AS is_current
FROM amenities_changelog c WHERE c.change_at IS NOT NULL
