WITH typed AS (
    SELECT
        specialofferid AS special_offer_id,
        productid AS product_id,
        TRY_CAST(modifieddate AS TIMESTAMPTZ)::TIMESTAMP AS modified_at,
        rowguid AS row_guid,
        extracted_at::TIMESTAMP AS extracted_at,
        record_no
    FROM raw_offer_product
)
SELECT *, MAP {
    'valid_special_offer_id': special_offer_id IS NOT NULL,
    'valid_product_id': product_id IS NOT NULL,
    'valid_modified_at': modified_at IS NOT NULL
} AS verdicts
FROM typed
