-- Typed, renamed amenity change log.
SELECT listing_id, change_at, amenities AS amenities_json FROM amenities_changelog
