-- Each change instant with its UTC day.
SELECT listing_id, change_at, CAST(timezone('UTC', change_at) AS DATE) AS change_date FROM amenities_changelog
