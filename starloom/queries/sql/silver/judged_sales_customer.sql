WITH typed AS (
    SELECT
        customerid AS customer_id,
        personid AS person_id,
        storeid AS store_id,
        territoryid AS territory_id,
        accountnumber AS account_number,
        TRY_CAST(modifieddate AS TIMESTAMPTZ)::TIMESTAMP AS modified_at,
        rowguid AS row_guid,
        extracted_at::TIMESTAMP AS extracted_at,
        record_no
    FROM raw_customer
)
SELECT *, MAP {
    'valid_customer_id': customer_id IS NOT NULL,
    'valid_modified_at': modified_at IS NOT NULL
} AS verdicts
FROM typed
