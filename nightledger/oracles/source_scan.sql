-- Stored row count of each raw source.
SELECT 'listings' AS source, count(*) AS row_count FROM listings
UNION ALL SELECT 'listing_calendar', count(*) FROM listing_calendar
UNION ALL SELECT 'generated_reviews', count(*) FROM generated_reviews
UNION ALL SELECT 'amenities_changelog', count(*) FROM amenities_changelog
