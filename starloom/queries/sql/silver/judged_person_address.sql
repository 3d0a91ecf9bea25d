WITH points AS (
    SELECT *,
        regexp_extract_all(hex(try(from_base64(regexp_replace(spatiallocation, '[^A-Za-z0-9+/=[:^ascii:]]', '', 'g')))), '..') AS bytes,
        len(bytes) >= 22 AND bytes[1:4] = ['E6', '10', '00', '00'] AS is_point
    FROM raw_address
),
typed AS (
    SELECT
        addressid AS address_id,
        addressline1 AS address_line_1,
        addressline2 AS address_line_2,
        city,
        stateprovinceid AS state_province_id,
        postalcode AS postal_code,
        spatiallocation AS spatial_location_raw,
        CASE WHEN is_point THEN unhex(array_to_string(list_reverse(bytes[7:14]), ''))::BIT::DOUBLE END AS latitude,
        CASE WHEN is_point THEN unhex(array_to_string(list_reverse(bytes[15:22]), ''))::BIT::DOUBLE END AS longitude,
        TRY_CAST(modifieddate AS TIMESTAMPTZ)::TIMESTAMP AS modified_at,
        rowguid AS row_guid,
        extracted_at::TIMESTAMP AS extracted_at,
        record_no
    FROM points
)
SELECT *, MAP {
    'valid_address_id': address_id IS NOT NULL,
    'valid_modified_at': modified_at IS NOT NULL,
    'valid_spatial_parse': (spatial_location_raw IS NULL) = (latitude IS NULL),
    'valid_latitude_range': coalesce(abs(latitude) <= 90, true),
    'valid_longitude_range': coalesce(abs(longitude) <= 180, true)
} AS verdicts
FROM typed
