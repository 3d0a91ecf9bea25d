SELECT * EXCLUDE (row_guid, extracted_at, record_no), sha256('dim_promotion|' || special_offer_id) AS promotion_key
FROM silver_sales_special_offer
QUALIFY row_number() OVER (PARTITION BY special_offer_id ORDER BY modified_at DESC, extracted_at DESC, record_no DESC) = 1
