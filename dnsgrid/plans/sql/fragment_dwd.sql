ods_ip AS (
  SELECT *,
    CASE WHEN regexp_full_match(client_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND TRY_CAST(split_part(client_ip, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(client_ip, '.', 2) AS BIGINT) <= 255
          AND TRY_CAST(split_part(client_ip, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(client_ip, '.', 4) AS BIGINT) <= 255
         THEN TRY_CAST(split_part(client_ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(client_ip, '.', 2) AS BIGINT) * 65536
            + TRY_CAST(split_part(client_ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(client_ip, '.', 4) AS BIGINT) END AS c_num,
    CASE WHEN regexp_full_match(target_ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND TRY_CAST(split_part(target_ip, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(target_ip, '.', 2) AS BIGINT) <= 255
          AND TRY_CAST(split_part(target_ip, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(target_ip, '.', 4) AS BIGINT) <= 255
         THEN TRY_CAST(split_part(target_ip, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(target_ip, '.', 2) AS BIGINT) * 65536
            + TRY_CAST(split_part(target_ip, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(target_ip, '.', 4) AS BIGINT) END AS t_num
  FROM dns_ods
),
dwd AS (
  SELECT o.client_ip, r.country, r.province, r.city, r.operator, lower(o.domain) AS domain, o.time, o.target_ip,
         o.rcode, o.query_type, lower(coalesce(o.authority_record, '')) AS authority_record,
         coalesce(o.add_msg, '') AS add_msg, o.dns_ip, o.year, o.month, o.day
  FROM ods_ip o LEFT JOIN ranges r ON o.c_num BETWEEN r.start_num AND r.end_num
),
dwd_full AS (
  SELECT o.client_ip, r.country, r.province, r.city, r.operator, lower(o.domain) AS domain, o.time, o.target_ip,
         t.country AS t_country, t.province AS t_province, t.city AS t_city, t.operator AS t_operator,
         o.rcode, o.query_type, lower(coalesce(o.authority_record, '')) AS authority_record,
         coalesce(o.add_msg, '') AS add_msg, o.dns_ip, o.year, o.month, o.day
  FROM ods_ip o
  LEFT JOIN ranges r ON o.c_num BETWEEN r.start_num AND r.end_num
  LEFT JOIN ranges t ON o.t_num BETWEEN t.start_num AND t.end_num
  WHERE length(o.target_ip) >= 7
)
