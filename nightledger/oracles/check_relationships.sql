-- Child listing ids with no listing, per child source.
SELECT 'listing_calendar' AS relation, listing_id, count(*) AS orphan_rows FROM listing_calendar c
WHERE listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = c.listing_id)
GROUP BY listing_id
UNION ALL
SELECT 'generated_reviews' AS relation, listing_id, count(*) AS orphan_rows FROM generated_reviews c
WHERE listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = c.listing_id)
GROUP BY listing_id
UNION ALL
SELECT 'amenities_changelog' AS relation, listing_id, count(*) AS orphan_rows FROM amenities_changelog c
WHERE listing_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.id = c.listing_id)
GROUP BY listing_id
