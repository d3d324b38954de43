-- Each customer under every pair of choices that selects them.
-- uses: filter_choices, customer_flags
SELECT *
FROM filter_choices
JOIN customer_flags ON chosen_country IN ('All', country) AND chosen_group IN ('All', acq_taxonomy)
