-- Every product at every dump, with a null state where the dump lacks it.
WITH listed AS (
    SELECT extracted_at AS taken_at, product_id, row_guid,
        struct_pack(*COLUMNS(* EXCLUDE (product_id, row_guid, extracted_at, record_no))) AS state
    FROM silver_product
    QUALIFY row_number() OVER (PARTITION BY extracted_at, product_id ORDER BY modified_at DESC, record_no DESC) = 1
)
SELECT *, lag(state) OVER in_time AS state_before, lag(row_guid) OVER in_time AS row_guid_before
FROM (SELECT DISTINCT extracted_at::TIMESTAMP AS taken_at FROM raw_product)
JOIN (SELECT product_id, min(taken_at) AS first_listed FROM listed GROUP BY product_id) ON taken_at >= first_listed
LEFT JOIN listed USING (taken_at, product_id)
WINDOW in_time AS (PARTITION BY product_id ORDER BY taken_at)
