WITH typed AS (
    SELECT
        salesorderid AS sales_order_id,
        TRY_CAST(revisionnumber AS INTEGER) AS revision_number,
        TRY_CAST(orderdate AS TIMESTAMPTZ)::TIMESTAMP AS order_date,
        TRY_CAST(duedate AS TIMESTAMPTZ)::TIMESTAMP AS due_date,
        TRY_CAST(shipdate AS TIMESTAMPTZ)::TIMESTAMP AS ship_date,
        TRY_CAST(status AS INTEGER) AS status,
        onlineorderflag AS online_order_flag,
        salesordernumber AS sales_order_number,
        purchaseordernumber AS purchase_order_number,
        accountnumber AS account_number,
        customerid AS customer_id,
        salespersonid AS sales_person_id,
        territoryid AS territory_id,
        billtoaddressid AS bill_to_address_id,
        shiptoaddressid AS ship_to_address_id,
        shipmethodid AS ship_method_id,
        creditcardid AS credit_card_id,
        creditcardapprovalcode AS credit_card_approval_code,
        currencyrateid AS currency_rate_id,
        TRY_CAST(subtotal::VARCHAR AS DECIMAL(18, 4)) AS sub_total,
        TRY_CAST(taxamt::VARCHAR AS DECIMAL(18, 4)) AS tax_amount,
        TRY_CAST(freight::VARCHAR AS DECIMAL(18, 4)) AS freight,
        TRY_CAST(totaldue::VARCHAR AS DECIMAL(18, 4)) AS total_due,
        TRY_CAST(modifieddate AS TIMESTAMPTZ)::TIMESTAMP AS modified_at,
        rowguid AS row_guid,
        extracted_at::TIMESTAMP AS extracted_at,
        record_no
    FROM raw_order_header
)
SELECT *, MAP {
    'valid_sales_order_id': sales_order_id IS NOT NULL,
    'valid_sales_order_number': sales_order_number IS NOT NULL,
    'valid_customer_id': customer_id IS NOT NULL,
    'valid_order_date': order_date IS NOT NULL,
    'valid_modified_at': modified_at IS NOT NULL,
    'valid_due_date': coalesce(due_date >= order_date, due_date IS NULL),
    'valid_ship_date': coalesce(ship_date >= order_date, ship_date IS NULL),
    'valid_sub_total': sub_total >= 0,
    'valid_tax_amount': tax_amount >= 0,
    'valid_freight': freight >= 0,
    'valid_total_due': total_due >= 0
} AS verdicts
FROM typed
