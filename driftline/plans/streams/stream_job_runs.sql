SELECT submitted_at::DATE AS submit_date, hour(submitted_at)::INT AS submit_hour, status, count(*) AS n_jobs,
       sum(funds) AS total_funds, sum(final_cash) AS total_final_cash
FROM sim_jobs JOIN (${job_batch}) USING (job_id)
GROUP BY ALL
