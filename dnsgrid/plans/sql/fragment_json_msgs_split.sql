json_msgs AS (
  SELECT msg_offset, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
  FROM dns_messages WHERE topic = 'dns-json'
),
json_fields AS (
  SELECT *, string_split(regexp_replace(json_extract_string(v, '$.message'), ',+$', ''), ',') AS f FROM json_msgs
)
