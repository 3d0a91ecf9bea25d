SELECT 'sales.salesorderheader' AS source_table, to_json(raw) AS line FROM raw_order_header raw
UNION ALL
SELECT 'sales.salesorderdetail' AS source_table, to_json(raw) AS line FROM raw_order_detail raw
UNION ALL
SELECT 'sales.specialoffer' AS source_table, to_json(raw) AS line FROM raw_special_offer raw
UNION ALL
SELECT 'sales.specialofferproduct' AS source_table, to_json(raw) AS line FROM raw_offer_product raw
UNION ALL
SELECT 'sales.currencyrate' AS source_table, to_json(raw) AS line FROM raw_currency_rate raw
UNION ALL
SELECT 'sales.salesterritory' AS source_table, to_json(raw) AS line FROM raw_territory raw
UNION ALL
SELECT 'sales.customer' AS source_table, to_json(raw) AS line FROM raw_customer raw
UNION ALL
SELECT 'production.product' AS source_table, to_json(raw) AS line FROM raw_product raw
UNION ALL
SELECT 'person.person' AS source_table, to_json(raw) AS line FROM raw_person raw
UNION ALL
SELECT 'person.emailaddress' AS source_table, to_json(raw) AS line FROM raw_email_address raw
UNION ALL
SELECT 'person.address' AS source_table, to_json(raw) AS line FROM raw_address raw
UNION ALL
SELECT source_table, to_json(raw) AS line FROM raw_lookup raw
WHERE source_table IN (
    'production.productsubcategory', 'production.productcategory', 'person.stateprovince', 'person.countryregion'
)
