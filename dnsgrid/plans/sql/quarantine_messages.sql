WITH /*json_msgs_split*/, /*pipe_records*/,
reasons AS (
  SELECT msg_offset,
         CASE WHEN v IS NULL OR json_type(v) <> 'OBJECT' THEN 'json'
              WHEN json_type(v, '$.message') IS DISTINCT FROM 'VARCHAR' THEN 'message'
              WHEN len(f) <> 9 THEN 'fields'
              WHEN length(f[3]) < 8 THEN 'time' END AS reason
  FROM json_fields
  UNION ALL
  SELECT msg_offset, 'fields' FROM dns_messages
  WHERE topic = 'dns-pipe' AND msg_offset NOT IN (SELECT msg_offset FROM pipe_records)
  UNION ALL
  SELECT msg_offset, 'topic' FROM dns_messages WHERE topic NOT IN ('dns-json', 'dns-pipe')
)
SELECT m.msg_offset, m.topic, r.reason, m.value
FROM reasons r JOIN dns_messages m ON m.msg_offset = r.msg_offset WHERE r.reason IS NOT NULL
