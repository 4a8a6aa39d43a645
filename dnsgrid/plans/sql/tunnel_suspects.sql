WITH names AS (
  SELECT client_ip, regexp_replace(lower(domain), '\.+$', '') AS name FROM dns_ods WHERE domain IS NOT NULL
),
labels AS (SELECT *, string_split(name, '.') AS parts FROM names WHERE length(name) >= 100),
cut AS (SELECT *, CASE WHEN array_to_string(parts[-2:], '.') = 'com.cn' THEN 3 ELSE 2 END AS k FROM labels),
below AS (SELECT client_ip, name, array_to_string(parts[-k:], '.') AS parent FROM cut WHERE len(parts) > k),
counted AS (SELECT client_ip, parent, name, count(*) AS n FROM below GROUP BY ALL)
SELECT client_ip, parent, sum(n)::BIGINT AS cnt, count(*) AS names,
       sum(length(name) - length(parent) - 1)::BIGINT AS payload_chars
FROM counted GROUP BY client_ip, parent
