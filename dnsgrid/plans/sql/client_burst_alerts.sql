WITH /*json_records*/, /*pipe_records*/,
records AS (
  SELECT msg_offset, client_ip, time FROM json_records UNION ALL SELECT msg_offset, client_ip, time FROM pipe_records
),
events AS (
  SELECT client_ip, ev FROM (
    SELECT r.client_ip, m.kafka_ts,
           CASE WHEN regexp_full_match(r.time, '[0-9]{14}') THEN try_strptime(r.time, '%Y%m%d%H%M%S') END AS ev
    FROM records r JOIN dns_messages m ON m.msg_offset = r.msg_offset)
  WHERE epoch_us(kafka_ts) - epoch_us(ev) BETWEEN 0 AND 10000000
),
windowed AS (
  SELECT client_ip, make_timestamp((epoch_us(ev) // 30000000 - i) * 30000000) AS window_start
  FROM events, range(4) AS steps(i)
)
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, client_ip, count(*) AS cnt
FROM windowed
GROUP BY window_start, client_ip
HAVING count(*) > 5 AND window_start + INTERVAL 130 SECOND <= (SELECT max(ev) FROM events)
