WITH typed AS (
    SELECT
        businessentityid AS business_entity_id,
        emailaddressid AS email_address_id,
        emailaddress AS email_address,
        TRY_CAST(modifieddate AS TIMESTAMPTZ)::TIMESTAMP AS modified_at,
        rowguid AS row_guid,
        extracted_at::TIMESTAMP AS extracted_at,
        record_no
    FROM raw_email_address
)
SELECT *, MAP {
    'valid_business_entity_id': business_entity_id IS NOT NULL,
    'valid_email_address_id': email_address_id IS NOT NULL,
    'valid_modified_at': modified_at IS NOT NULL
} AS verdicts
FROM typed
