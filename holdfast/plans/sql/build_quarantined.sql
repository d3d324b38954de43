-- uses: clean_build_marts, clean_check_results
WITH sources (node, row_count, all_rows, valid_rows, placed_rows) AS (
  SELECT 'customers', count(customer_country), count(*), count(customer_country), NULL
  FROM customers
  UNION ALL
  SELECT 'acq_orders', (SELECT count(*) FROM kept_acq_orders), count(*), count(*),
    count(customer_country)
  FROM acq_orders LEFT JOIN kept_customers USING (customer_id)
  UNION ALL
  SELECT 'activity', (SELECT count(*) FROM kept_activity), count(*),
    count(*) FILTER (from_date <= to_date), NULL
  FROM activity
)
SELECT
  *,
  (SELECT count(*) FROM clean_check_results WHERE table_name = node AND failures > 0)
    AS failed_checks
FROM (
  SELECT
    node,
    row_count,
    all_rows - valid_rows AS invalid_rows,
    valid_rows - ifnull(placed_rows, row_count) AS orphan_rows,
    ifnull(placed_rows, row_count) - row_count AS duplicate_rows
  FROM sources
  UNION ALL
  SELECT model, row_count, 0, 0, 0 FROM clean_build_marts
)
