-- uses: subscription_periods_by_tolerance
SELECT * EXCLUDE (tolerance) FROM subscription_periods_by_tolerance WHERE tolerance = 0
