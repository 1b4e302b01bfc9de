-- 'shared' when the text mentions shared in any case, else 'private'.
SELECT id AS listing_id, bathrooms_text,
       CASE WHEN lower(bathrooms_text) LIKE '%shared%' THEN 'shared' ELSE 'private' END AS bathroom_type
FROM listings
