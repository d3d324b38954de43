-- Every month, through the snapshot's, in which a customer held a subscription.
-- uses: stg_activity
SELECT DISTINCT
  customer_id,
  subscription_id,
  unnest(generate_series(
    date_trunc('month', from_date), least(to_date, $snapshot), INTERVAL 1 MONTH
  ))::DATE AS month
FROM stg_activity
