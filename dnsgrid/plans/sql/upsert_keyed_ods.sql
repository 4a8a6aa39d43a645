WITH /*json_records*/,
keyed AS (
  SELECT client_ip || domain || time AS id, *,
         row_number() OVER (PARTITION BY client_ip || domain || time ORDER BY msg_offset DESC) AS rn
  FROM json_ods
)
SELECT id, client_ip, domain, time, target_ip,
       CASE WHEN regexp_full_match(rcode, '-?[0-9]+') THEN coalesce(TRY_CAST(rcode AS INTEGER), 99) ELSE 99 END AS rcode,
       query_type, authority_record, add_msg, dns_ip, year, month, day
FROM keyed WHERE rn = 1
