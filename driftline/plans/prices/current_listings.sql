SELECT upper(trim(symbol, ' ')) AS listed_symbol, company_name, sector, industry
FROM companies
WHERE listed_symbol != ''
QUALIFY row_number() OVER (PARTITION BY listed_symbol ORDER BY listing_id DESC) = 1
