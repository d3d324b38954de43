-- Every pair of choices that the dashboard offers.
-- uses: filter_options
SELECT DISTINCT
  value AS chosen_country,
  unnest((SELECT list(value) FROM filter_options WHERE dimension = 'acq_taxonomy' AND value <> ''))
    AS chosen_group
FROM filter_options
WHERE dimension = 'country' AND value <> ''
