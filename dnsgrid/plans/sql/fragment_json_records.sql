json_msgs AS (
  SELECT msg_offset, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
  FROM dns_messages WHERE topic = 'dns-json'
),
json_members AS (
  SELECT msg_offset,
         CASE WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.message') = 'VARCHAR'
              THEN json_extract_string(v, '$.message') END AS msg
  FROM json_msgs
),
json_split AS (
  SELECT msg_offset, string_split(regexp_replace(msg, ',+$', ''), ',') AS f
  FROM json_members WHERE msg IS NOT NULL
),
json_records AS (
  SELECT msg_offset, f[1] AS client_ip, f[2] AS domain, f[3] AS time, f[4] AS target_ip, f[5] AS rcode,
         f[6] AS query_type, f[7] AS authority_record, f[8] AS add_msg, f[9] AS dns_ip
  FROM json_split WHERE len(f) = 9
),
json_ods AS (
  SELECT client_ip, domain, time, target_ip, rcode, query_type, authority_record, add_msg, dns_ip,
         substring(time, 1, 4) AS year, substring(time, 5, 2) AS month, substring(time, 7, 2) AS day, msg_offset
  FROM json_records WHERE length(time) >= 8
)
