WITH typed AS (
    SELECT
        productsubcategoryid AS product_subcategory_id,
        productcategoryid AS product_category_id,
        name AS product_subcategory_name,
        TRY_CAST(modifieddate AS TIMESTAMPTZ)::TIMESTAMP AS modified_at,
        rowguid AS row_guid,
        extracted_at::TIMESTAMP AS extracted_at,
        record_no
    FROM raw_lookup
    WHERE source_table = 'production.productsubcategory'
)
SELECT *, MAP {
    'valid_product_subcategory_id': product_subcategory_id IS NOT NULL,
    'valid_product_category_id': product_category_id IS NOT NULL,
    'valid_modified_at': modified_at IS NOT NULL
} AS verdicts
FROM typed
