WITH typed AS (
    SELECT
        productid AS product_id,
        productnumber AS product_number,
        name AS product_name,
        makeflag AS make_flag,
        finishedgoodsflag AS finished_goods_flag,
        color,
        TRY_CAST(safetystocklevel AS INTEGER) AS safety_stock_level,
        TRY_CAST(reorderpoint AS INTEGER) AS reorder_point,
        TRY_CAST(standardcost::VARCHAR AS DECIMAL(18, 4)) AS standard_cost,
        TRY_CAST(listprice::VARCHAR AS DECIMAL(18, 4)) AS list_price,
        size,
        sizeunitmeasurecode AS size_unit_measure_code,
        weightunitmeasurecode AS weight_unit_measure_code,
        TRY_CAST(weight::VARCHAR AS DECIMAL(18, 4)) AS weight,
        TRY_CAST(daystomanufacture AS INTEGER) AS days_to_manufacture,
        productline AS product_line,
        class,
        style,
        productsubcategoryid AS product_subcategory_id,
        productmodelid AS product_model_id,
        TRY_CAST(sellstartdate AS TIMESTAMPTZ)::TIMESTAMP AS sell_start_date,
        TRY_CAST(sellenddate AS TIMESTAMPTZ)::TIMESTAMP AS sell_end_date,
        TRY_CAST(modifieddate AS TIMESTAMPTZ)::TIMESTAMP AS modified_at,
        rowguid AS row_guid,
        extracted_at::TIMESTAMP AS extracted_at,
        record_no
    FROM raw_product
)
SELECT *, MAP {
    'valid_product_id': product_id IS NOT NULL,
    'valid_product_number': product_number IS NOT NULL,
    'valid_modified_at': modified_at IS NOT NULL,
    'valid_safety_stock_level': safety_stock_level >= 0,
    'valid_reorder_point': reorder_point >= 0,
    'valid_standard_cost': standard_cost >= 0,
    'valid_list_price': list_price >= 0,
    'valid_days_to_manufacture': days_to_manufacture >= 0,
    'valid_weight': coalesce(weight >= 0, true),
    'valid_sell_date_range': coalesce(sell_end_date >= sell_start_date, true)
} AS verdicts
FROM typed
