WITH /*ranges*/, /*dwd*/
SELECT domain, count(*) AS cnt FROM dwd WHERE country = '中国'
GROUP BY domain ORDER BY cnt DESC, domain ASC NULLS LAST LIMIT 20
