SELECT *
FROM (${ingest_price_files})
SEMI JOIN (SELECT folder, unnest(string_split(symbols, ',')) AS symbol FROM (${job_validation})) USING (folder, symbol)
