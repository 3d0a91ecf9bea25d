WITH typed AS (
    SELECT
        territoryid AS territory_id,
        name AS territory_name,
        countryregioncode AS country_region_code,
        groupname AS territory_group,
        TRY_CAST(salesytd::VARCHAR AS DECIMAL(18, 4)) AS sales_ytd,
        TRY_CAST(saleslastyear::VARCHAR AS DECIMAL(18, 4)) AS sales_last_year,
        TRY_CAST(costytd::VARCHAR AS DECIMAL(18, 4)) AS cost_ytd,
        TRY_CAST(costlastyear::VARCHAR AS DECIMAL(18, 4)) AS cost_last_year,
        TRY_CAST(modifieddate AS TIMESTAMPTZ)::TIMESTAMP AS modified_at,
        rowguid AS row_guid,
        extracted_at::TIMESTAMP AS extracted_at,
        record_no
    FROM raw_territory
)
SELECT *, MAP {
    'valid_territory_id': territory_id IS NOT NULL,
    'valid_modified_at': modified_at IS NOT NULL,
    'valid_sales_ytd': sales_ytd >= 0,
    'valid_sales_last_year': sales_last_year >= 0,
    'valid_cost_ytd': cost_ytd >= 0,
    'valid_cost_last_year': cost_last_year >= 0
} AS verdicts
FROM typed
