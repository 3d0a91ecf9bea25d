WITH typed AS (
    SELECT
        countryregioncode AS country_region_code,
        name AS country_region_name,
        TRY_CAST(modifieddate AS TIMESTAMPTZ)::TIMESTAMP AS modified_at,
        extracted_at::TIMESTAMP AS extracted_at,
        record_no
    FROM raw_lookup
    WHERE source_table = 'person.countryregion'
)
SELECT *, MAP {
    'valid_country_region_code': country_region_code IS NOT NULL,
    'valid_modified_at': modified_at IS NOT NULL
} AS verdicts
FROM typed
