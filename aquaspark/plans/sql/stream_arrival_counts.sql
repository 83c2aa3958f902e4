-- Rows and late rows per load day and organization.
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, org_id, count(*) AS n_records,
  count(*) FILTER (WHERE (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL) AND CAST(timezone('UTC', loaded_at) AS DATE) - CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) > 365) AS n_late
FROM wq_results GROUP BY ALL
