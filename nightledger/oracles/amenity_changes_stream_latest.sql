-- Each listing's latest change (greatest instant, then greatest list, a list beating NULL).
SELECT listing_id, change_at, amenities_json FROM (
    SELECT listing_id, change_at, amenities AS amenities_json,
           row_number() OVER (PARTITION BY listing_id ORDER BY change_at DESC, amenities DESC NULLS LAST) AS rn
    FROM amenities_changelog WHERE change_at IS NOT NULL
) WHERE rn = 1
