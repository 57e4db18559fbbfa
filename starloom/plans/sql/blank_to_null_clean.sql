SELECT CASE WHEN regexp_replace(compound_name, '\s', '', 'g') <> '' THEN compound_name END AS compound_name,
       year, state_code, county_code,
       CASE WHEN regexp_replace(low_est, '\s', '', 'g') <> '' THEN low_est END AS low_est,
       CASE WHEN regexp_replace(high_est, '\s', '', 'g') <> '' THEN high_est END AS high_est
FROM usage_estimates
