WITH /*ranges*/, /*dwd*/
SELECT country, count(*) AS cnt, count(CASE WHEN rcode <> '0' THEN 1 END) AS errors FROM dwd GROUP BY country
