WITH /*ranges*/, /*dwd*/
SELECT t_country, t_province, count(*) AS cnt FROM dwd_full GROUP BY t_country, t_province
ORDER BY cnt DESC, t_country ASC NULLS LAST, t_province ASC NULLS LAST LIMIT 40
