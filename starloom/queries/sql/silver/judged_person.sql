WITH typed AS (
    SELECT
        businessentityid AS business_entity_id,
        persontype AS person_type,
        namestyle AS name_style,
        title,
        firstname AS first_name,
        middlename AS middle_name,
        lastname AS last_name,
        suffix,
        TRY_CAST(emailpromotion AS INTEGER) AS email_promotion,
        demographics AS demographics_raw,
        TRY_CAST(texts['TotalPurchaseYTD'] AS DECIMAL(18, 4)) AS total_purchase_ytd,
        TRY_CAST(regexp_extract(texts['DateFirstPurchase'], '^(\d{4}-\d\d-\d\d)Z$', 1) AS DATE) AS date_first_purchase,
        TRY_CAST(regexp_extract(texts['BirthDate'], '^(\d{4}-\d\d-\d\d)Z$', 1) AS DATE) AS birth_date,
        texts['MaritalStatus'] AS marital_status,
        texts['YearlyIncome'] AS yearly_income,
        texts['Gender'] AS gender,
        TRY_CAST(texts['TotalChildren'] AS INTEGER) AS total_children,
        TRY_CAST(texts['NumberChildrenAtHome'] AS INTEGER) AS number_children_at_home,
        texts['Education'] AS education,
        texts['Occupation'] AS occupation,
        texts['HomeOwnerFlag'] = '1' AS home_owner_flag,
        TRY_CAST(texts['NumberCarsOwned'] AS INTEGER) AS number_cars_owned,
        texts['CommuteDistance'] AS commute_distance,
        TRY_CAST(modifieddate AS TIMESTAMPTZ)::TIMESTAMP AS modified_at,
        rowguid AS row_guid,
        extracted_at::TIMESTAMP AS extracted_at,
        record_no
    FROM person_xml_texts
)
SELECT *, MAP {
    'valid_business_entity_id': business_entity_id IS NOT NULL,
    'valid_modified_at': modified_at IS NOT NULL
} AS verdicts
FROM typed
