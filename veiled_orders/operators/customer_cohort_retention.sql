WITH bought AS (
    SELECT DISTINCT coalesce(c.customer_unique_id, '') AS person, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
    FROM shop_orders o JOIN customers c ON coalesce(o.customer_id, '') = coalesce(c.customer_id, '')
    WHERE o.order_purchase_timestamp IS NOT NULL
), cohorts AS (
    SELECT person, min(month) AS cohort_month FROM bought GROUP BY person
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_people FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS people, cohort_people,
       CAST(round(CAST(count(*) AS DECIMAL(18, 4)) * 100 / cohort_people, 1) AS DECIMAL(5, 1)) AS retention_percentage
FROM bought JOIN cohorts USING (person) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_people
