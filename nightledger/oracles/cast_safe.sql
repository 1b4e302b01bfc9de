-- First number in the bathroom text as text and as a double.
SELECT id AS listing_id, bathrooms_text,
       NULLIF(regexp_extract(bathrooms_text, '[0-9]+(\.[0-9]+)?'), '') AS number_text,
       TRY_CAST(NULLIF(regexp_extract(bathrooms_text, '[0-9]+(\.[0-9]+)?'), '') AS DOUBLE) AS number
FROM listings
