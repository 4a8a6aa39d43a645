WITH /*ranges*/, /*dwd*/
SELECT country, count(*) AS cnt FROM dwd_full GROUP BY country
