WITH /*ranges*/, /*json_records*/,
located AS (
  SELECT lower(o.domain) AS domain, r.country
  FROM (SELECT *,
          CASE WHEN regexp_full_match(client_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                AND TRY_CAST(split_part(client_ip, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(client_ip, '.', 2) AS BIGINT) <= 255
                AND TRY_CAST(split_part(client_ip, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(client_ip, '.', 4) AS BIGINT) <= 255
               THEN TRY_CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
                  + TRY_CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS c_num
        FROM json_ods) o
  LEFT JOIN ranges r ON o.c_num BETWEEN r.start_num AND r.end_num
)
SELECT domain, count(*) AS cnt FROM located WHERE country = '中国'
GROUP BY domain ORDER BY cnt DESC, domain ASC NULLS LAST LIMIT 20
