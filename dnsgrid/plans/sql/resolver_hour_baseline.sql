WITH events AS (
  SELECT dns_ip, date_trunc('hour', try_strptime(time, '%Y%m%d%H%M%S')) AS hour_start
  FROM dns_ods WHERE dns_ip IS NOT NULL AND regexp_full_match(time, '[0-9]{14}')
),
counts AS (SELECT dns_ip, hour_start, count(*) AS cnt FROM events WHERE hour_start IS NOT NULL GROUP BY ALL),
every_hour AS (
  SELECT dns_ip, CAST(day AS TIMESTAMP) + to_hours(h) AS hour_start, h
  FROM (SELECT DISTINCT dns_ip FROM counts), (SELECT DISTINCT CAST(hour_start AS DATE) AS day FROM counts), range(0, 24) AS hours(h)
),
filled AS (SELECT dns_ip, hour_start, h, coalesce(cnt, 0) AS cnt FROM every_hour LEFT JOIN counts USING (dns_ip, hour_start))
SELECT dns_ip, hour_start, cnt, CASE WHEN count(*) OVER before = 7 THEN CAST(median(cnt) OVER before AS BIGINT) END AS usual
FROM filled WINDOW before AS (PARTITION BY dns_ip, h ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
