WITH /*json_records*/,
copies AS (
  SELECT o.*, row_number() OVER (PARTITION BY m.value ORDER BY m.kafka_ts, m.msg_offset) AS copy
  FROM json_ods o JOIN dns_messages m ON m.msg_offset = o.msg_offset
)
SELECT client_ip, domain, time, target_ip, rcode, query_type, authority_record, add_msg, dns_ip, year, month, day
FROM copies WHERE copy = 1
