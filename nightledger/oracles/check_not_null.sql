-- Null counts of the declared not-null columns of the raw sources.
SELECT 'listings' AS relation, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM listings
UNION ALL SELECT 'listings', 'host_id', count(*) FILTER (WHERE host_id IS NULL) FROM listings
UNION ALL SELECT 'listing_calendar', 'listing_id', count(*) FILTER (WHERE listing_id IS NULL) FROM listing_calendar
UNION ALL SELECT 'listing_calendar', 'date', count(*) FILTER (WHERE date IS NULL) FROM listing_calendar
UNION ALL SELECT 'generated_reviews', 'listing_id', count(*) FILTER (WHERE listing_id IS NULL) FROM generated_reviews
UNION ALL SELECT 'amenities_changelog', 'listing_id', count(*) FILTER (WHERE listing_id IS NULL) FROM amenities_changelog
UNION ALL SELECT 'amenities_changelog', 'change_at', count(*) FILTER (WHERE change_at IS NULL) FROM amenities_changelog
