-- Ten host-verification flags per listing row.
SELECT id AS listing_id,
    lower(host_verifications) LIKE '%email%' AS host_verified_email,
    lower(host_verifications) LIKE '%phone%' AS host_verified_phone,
    lower(host_verifications) LIKE '%reviews%' AS host_verified_reviews,
    lower(host_verifications) LIKE '%kba%' AS host_verified_kba,
    lower(host_verifications) LIKE '%government_id%' AS host_verified_government_id,
    lower(host_verifications) LIKE '%identity_manual%' AS host_verified_identity_manual,
    lower(host_verifications) LIKE '%work_email%' AS host_verified_identity_work_email,
    lower(host_verifications) LIKE '%facebook%' AS host_verified_identity_facebook,
    lower(host_verifications) LIKE '%offline_government_id%' AS host_verified_identity_offline_government_id,
    lower(host_verifications) LIKE '%jumio%' AS host_verified_identity_offline_jumio
FROM listings
