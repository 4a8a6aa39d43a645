WITH /*ranges*/,
ods_ip AS (
  SELECT * FROM (
    SELECT * FROM dns_ods WHERE year = '2026' AND month = '03' AND day = '01'
    ORDER BY client_ip ASC NULLS LAST, domain ASC NULLS LAST, time ASC NULLS LAST, target_ip ASC NULLS LAST,
             rcode ASC NULLS LAST, query_type ASC NULLS LAST, authority_record ASC NULLS LAST, add_msg ASC NULLS LAST,
             dns_ip ASC NULLS LAST, year ASC NULLS LAST, month ASC NULLS LAST, day ASC NULLS LAST
    LIMIT 100) s,
  LATERAL (SELECT
    CASE WHEN regexp_full_match(s.client_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND TRY_CAST(split_part(s.client_ip, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(s.client_ip, '.', 2) AS BIGINT) <= 255
          AND TRY_CAST(split_part(s.client_ip, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(s.client_ip, '.', 4) AS BIGINT) <= 255
         THEN TRY_CAST(split_part(s.client_ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(s.client_ip, '.', 2) AS BIGINT) * 65536
            + TRY_CAST(split_part(s.client_ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(s.client_ip, '.', 4) AS BIGINT) END AS c_num) n
)
SELECT o.client_ip, r.country, r.province, r.city, r.operator, lower(o.domain) AS domain, o.time, o.target_ip,
       o.rcode, o.query_type, lower(coalesce(o.authority_record, '')) AS authority_record,
       coalesce(o.add_msg, '') AS add_msg, o.dns_ip, o.year, o.month, o.day
FROM ods_ip o LEFT JOIN ranges r ON o.c_num BETWEEN r.start_num AND r.end_num
