pipe_split AS (
  SELECT msg_offset, string_split(regexp_replace(decode(value), '\|+$', ''), '|') AS f
  FROM dns_messages WHERE topic = 'dns-pipe'
),
pipe_records AS (
  SELECT msg_offset, f[1] AS client_ip, f[2] AS domain, f[3] AS time, f[4] AS target_ip, f[5] AS rcode,
         f[6] AS query_type, f[7] AS authority_record, f[8] AS add_msg, f[9] AS dns_ip
  FROM pipe_split WHERE len(f) = 9
)
