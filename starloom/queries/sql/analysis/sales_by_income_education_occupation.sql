SELECT
    yearly_income, education, occupation,
    sum(COLUMNS('_amount$')),
    sum(COLUMNS('^order_(quantity|count)$'))::BIGINT,
    sum(customer_count)::BIGINT AS customer_count,
    rank() OVER (ORDER BY sum(net_sales_amount) DESC)::INTEGER AS place
FROM bi_customer_segments
GROUP BY yearly_income, education, occupation
