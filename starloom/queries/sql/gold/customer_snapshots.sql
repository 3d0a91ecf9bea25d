WITH people AS (
    SELECT *
    FROM silver_person JOIN extract_times ON extracted_at <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY taken_at, business_entity_id ORDER BY modified_at DESC, extracted_at DESC, record_no DESC
    ) = 1
),
addresses AS (
    SELECT *
    FROM silver_person_address JOIN extract_times ON extracted_at <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY taken_at, address_id ORDER BY modified_at DESC, extracted_at DESC, record_no DESC
    ) = 1
),
provinces AS (
    SELECT *
    FROM silver_person_state_province JOIN extract_times ON extracted_at <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY taken_at, state_province_id ORDER BY modified_at DESC, extracted_at DESC, record_no DESC
    ) = 1
),
countries AS (
    SELECT *
    FROM silver_person_country_region JOIN extract_times ON extracted_at <= taken_at
    QUALIFY row_number() OVER (
        PARTITION BY taken_at, country_region_code ORDER BY modified_at DESC, extracted_at DESC, record_no DESC
    ) = 1
),
known AS (
    SELECT c.taken_at, c.customer_id, c.person_id, c.store_id, c.territory_id, c.account_number,
        p.person_type, p.title, p.first_name, p.middle_name, p.last_name, p.suffix, p.email_promotion, c.email_address,
        p.birth_date, p.marital_status, p.yearly_income, p.gender, p.total_children, p.number_children_at_home,
        p.education, p.occupation, p.home_owner_flag, p.number_cars_owned, p.commute_distance,
        c.address_id, a.address_line_1, a.address_line_2, a.city, a.postal_code,
        s.state_province_id, s.state_province_code, s.state_province_name, n.country_region_code, n.country_region_name,
        greatest(
            c.modified_at, p.modified_at, a.modified_at, s.modified_at, n.modified_at,
            c.email_modified_at, c.order_modified_at
        ) AS modified_at
    FROM contact_snapshots c
    LEFT JOIN people p ON p.taken_at = c.taken_at AND p.business_entity_id = c.person_id
    LEFT JOIN addresses a ON a.taken_at = c.taken_at AND a.address_id = c.address_id
    LEFT JOIN provinces s ON s.taken_at = c.taken_at AND s.state_province_id = a.state_province_id
    LEFT JOIN countries n ON n.taken_at = c.taken_at AND n.country_region_code = s.country_region_code
),
mentioned AS (
    SELECT taken_at, customer_id FROM silver_sales_order_header JOIN extract_times ON extracted_at <= taken_at
    EXCEPT
    SELECT taken_at, customer_id FROM known
)
SELECT *, false AS is_late_arriving, sha256('dim_customer|' || customer_id || '|' || modified_at) AS customer_key
FROM known
UNION ALL BY NAME
SELECT *, true AS is_late_arriving, sha256('dim_customer|' || customer_id || '|inferred') AS customer_key,
    TIMESTAMP '1900-01-01' AS modified_at
FROM mentioned
WHERE customer_id IS NOT NULL
