WITH typed AS (
    SELECT
        currencyrateid AS currency_rate_id,
        TRY_CAST(currencyratedate AS TIMESTAMPTZ)::TIMESTAMP AS currency_rate_date,
        fromcurrencycode AS from_currency_code,
        tocurrencycode AS to_currency_code,
        TRY_CAST(averagerate::VARCHAR AS DECIMAL(18, 6)) AS average_rate,
        TRY_CAST(endofdayrate::VARCHAR AS DECIMAL(18, 6)) AS end_of_day_rate,
        TRY_CAST(modifieddate AS TIMESTAMPTZ)::TIMESTAMP AS modified_at,
        extracted_at::TIMESTAMP AS extracted_at,
        record_no
    FROM raw_currency_rate
)
SELECT *, MAP {
    'valid_currency_rate_id': currency_rate_id IS NOT NULL,
    'valid_modified_at': modified_at IS NOT NULL,
    'valid_from_currency_code': length(from_currency_code) = 3,
    'valid_to_currency_code': length(to_currency_code) = 3,
    'valid_average_rate': average_rate > 0,
    'valid_end_of_day_rate': end_of_day_rate > 0
} AS verdicts
FROM typed
