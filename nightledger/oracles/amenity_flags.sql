-- Ten amenity flags per change-log row.
SELECT listing_id, change_at,
    lower(amenities) LIKE '%air conditioning%' AS has_air_conditioning,
    lower(amenities) LIKE '%lockbox%' AS has_lockbox,
    lower(amenities) LIKE '%first aid kit%' AS has_first_aid_kit,
    lower(amenities) LIKE '%wifi%' AS has_wifi,
    lower(amenities) LIKE '%essentials%' AS has_essentials,
    lower(amenities) LIKE '%long term stays allowed%' AS has_long_term_stay_allowed,
    lower(amenities) LIKE '%hot water%' AS has_hotwater,
    lower(amenities) LIKE '%bed linens%' AS has_bed_linens,
    lower(amenities) LIKE '%cooking basics%' AS has_cooking_basics,
    lower(amenities) LIKE '%kitchen%' AS has_kitchen
FROM amenities_changelog
