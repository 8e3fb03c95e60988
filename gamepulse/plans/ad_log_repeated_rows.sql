-- Page-view rows stored more than once, with their copy counts.
SELECT token, create_date, referer_ip, pvi, os, address, phone_model, domain_name, CAST(count(*) AS BIGINT) AS copies
FROM ad_log_new GROUP BY ALL HAVING count(*) > 1
