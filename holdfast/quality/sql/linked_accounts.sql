WITH RECURSIVE links AS (
  SELECT DISTINCT a.customer_id, b.customer_id AS other
  FROM activity a
  JOIN activity b ON a.subscription_id = b.subscription_id AND a.customer_id <> b.customer_id
),
reachable AS (
  SELECT customer_id, other FROM links
  UNION
  SELECT reachable.customer_id, links.other
  FROM reachable JOIN links ON links.customer_id = reachable.other
)
SELECT customer_id, min(other) AS account_id, count(*) AS account_size FROM reachable GROUP BY ALL
