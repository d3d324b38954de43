-- uses: spell_months, customer_periods, fct_customer_month
SELECT *, raw_mau = period_mau AND raw_mau = fact_mau + unregistered_mau AS is_reconciled
FROM (
  SELECT
    first_day AS month,
    (SELECT count(DISTINCT customer_id) FROM spell_months s WHERE s.month = first_day) AS raw_mau,
    (
      SELECT count(DISTINCT customer_id) FROM customer_periods
      WHERE subscription_period_start <= last_day(first_day)
        AND subscription_period_end >= first_day
    ) AS period_mau,
    (
      SELECT count(*) FROM fct_customer_month
      WHERE calendar_month = first_day AND has_active_subscription
    ) AS fact_mau,
    (
      SELECT count(DISTINCT customer_id) FROM spell_months s ANTI JOIN customers USING (customer_id)
      WHERE s.month = first_day
    ) AS unregistered_mau
  FROM (
    SELECT unnest(generate_series(min(month), $snapshot, INTERVAL 1 MONTH))::DATE AS first_day
    FROM spell_months
  )
)
