WITH typed AS (
    SELECT
        stateprovinceid AS state_province_id,
        stateprovincecode AS state_province_code,
        countryregioncode AS country_region_code,
        isonlystateprovinceflag AS is_only_state_province_flag,
        name AS state_province_name,
        territoryid AS territory_id,
        TRY_CAST(modifieddate AS TIMESTAMPTZ)::TIMESTAMP AS modified_at,
        rowguid AS row_guid,
        extracted_at::TIMESTAMP AS extracted_at,
        record_no
    FROM raw_lookup
    WHERE source_table = 'person.stateprovince'
)
SELECT *, MAP {
    'valid_state_province_id': state_province_id IS NOT NULL,
    'valid_country_region_code': country_region_code IS NOT NULL,
    'valid_modified_at': modified_at IS NOT NULL
} AS verdicts
FROM typed
