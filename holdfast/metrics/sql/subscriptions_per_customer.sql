-- uses: subscription_owners
SELECT
  count(*) AS customers,
  ifnull(sum(held), 0)::BIGINT AS subscriptions,
  sum(held) / count(*) AS mean_subscriptions,
  median(held) AS median_subscriptions,
  max(held) AS max_subscriptions
FROM (SELECT count(*) AS held FROM subscription_owners GROUP BY customer_id)
