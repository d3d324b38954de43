-- uses: dim_subscription, next_dim_subscription
SELECT *, 'unchanged' AS action FROM (FROM next_dim_subscription INTERSECT FROM dim_subscription)
UNION ALL
SELECT *, if(subscription_id IN (SELECT subscription_id FROM dim_subscription), 'update', 'insert')
FROM (FROM next_dim_subscription EXCEPT FROM dim_subscription)
