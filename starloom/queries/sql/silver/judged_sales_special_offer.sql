WITH typed AS (
    SELECT
        specialofferid AS special_offer_id,
        description,
        TRY_CAST(discountpct::VARCHAR AS DECIMAL(10, 4)) AS discount_pct,
        type AS promotion_type,
        category AS promotion_category,
        TRY_CAST(startdate AS TIMESTAMPTZ)::TIMESTAMP AS start_date,
        TRY_CAST(enddate AS TIMESTAMPTZ)::TIMESTAMP AS end_date,
        TRY_CAST(minqty AS INTEGER) AS min_qty,
        TRY_CAST(maxqty AS INTEGER) AS max_qty,
        TRY_CAST(modifieddate AS TIMESTAMPTZ)::TIMESTAMP AS modified_at,
        rowguid AS row_guid,
        extracted_at::TIMESTAMP AS extracted_at,
        record_no
    FROM raw_special_offer
)
SELECT *, MAP {
    'valid_special_offer_id': special_offer_id IS NOT NULL,
    'valid_modified_at': modified_at IS NOT NULL,
    'valid_discount_pct': discount_pct BETWEEN 0 AND 1,
    'valid_min_qty': min_qty >= 0,
    'valid_max_qty': coalesce(max_qty >= min_qty, max_qty IS NULL),
    'valid_offer_date_range': end_date >= start_date
} AS verdicts
FROM typed
