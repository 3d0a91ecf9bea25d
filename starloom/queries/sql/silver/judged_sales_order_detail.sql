WITH typed AS (
    SELECT
        salesorderid AS sales_order_id,
        salesorderdetailid AS sales_order_detail_id,
        carriertrackingnumber AS carrier_tracking_number,
        TRY_CAST(orderqty AS INTEGER) AS order_quantity,
        productid AS product_id,
        specialofferid AS special_offer_id,
        TRY_CAST(unitprice::VARCHAR AS DECIMAL(18, 4)) AS unit_price,
        TRY_CAST(unitpricediscount::VARCHAR AS DECIMAL(18, 4)) AS unit_price_discount,
        TRY_CAST(linetotal::VARCHAR AS DECIMAL(18, 4)) AS line_total,
        TRY_CAST(modifieddate AS TIMESTAMPTZ)::TIMESTAMP AS modified_at,
        rowguid AS row_guid,
        extracted_at::TIMESTAMP AS extracted_at,
        record_no
    FROM raw_order_detail
)
SELECT *, MAP {
    'valid_sales_order_id': sales_order_id IS NOT NULL,
    'valid_sales_order_detail_id': sales_order_detail_id IS NOT NULL,
    'valid_product_id': product_id IS NOT NULL,
    'valid_special_offer_id': special_offer_id IS NOT NULL,
    'valid_modified_at': modified_at IS NOT NULL,
    'valid_order_quantity': order_quantity > 0,
    'valid_unit_price': unit_price >= 0,
    'valid_line_total': line_total >= 0,
    'valid_unit_price_discount': unit_price_discount BETWEEN 0 AND 1
} AS verdicts
FROM typed
