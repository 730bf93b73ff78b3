, bill AS (
    SELECT b.billid, date_trunc('month', b.billingdate)::DATE AS billing_month, coalesce(b.amount, 0) AS amount,
           b.billid IN (SELECT billid FROM stg_billing) AS kept,
           (SELECT count(*) FROM fact_billing f WHERE f.billing_src = b.billid) AS n
    FROM billing b
)
SELECT billing_month, count(*) AS source_bills, sum(n)::BIGINT AS fact_rows,
       sum(amount)::DECIMAL(20,2) AS source_amount,
       coalesce(sum(amount) FILTER (NOT kept), 0)::DECIMAL(20,2) AS rejected_amount,
       coalesce(sum(amount) FILTER (kept AND n = 0), 0)::DECIMAL(20,2) AS unmatched_amount,
       coalesce(sum((n - 1) * amount) FILTER (n > 1), 0)::DECIMAL(20,2) AS repeated_amount,
       sum(n * amount)::DECIMAL(20,2) AS fact_amount
FROM bill GROUP BY billing_month
