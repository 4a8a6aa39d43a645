WITH /*json_records*/, /*pipe_records*/,
timed AS (
  SELECT m.topic, m.kafka_ts, r.time FROM json_records r JOIN dns_messages m ON r.msg_offset = m.msg_offset
  UNION ALL
  SELECT m.topic, m.kafka_ts, r.time FROM pipe_records r JOIN dns_messages m ON r.msg_offset = m.msg_offset
),
lagged AS (
  SELECT topic,
         CASE WHEN regexp_full_match(time, '[0-9]{14}') THEN try_strptime(time, '%Y%m%d%H%M%S') END AS ev,
         kafka_ts
  FROM timed
)
SELECT topic,
       CASE WHEN ev IS NULL THEN 'invalid'
            WHEN epoch_us(kafka_ts) - epoch_us(ev) >= 7200000000 THEN 'very_late'
            WHEN epoch_us(kafka_ts) - epoch_us(ev) >= 30000000 THEN 'late'
            WHEN epoch_us(kafka_ts) - epoch_us(ev) >= 2000000 THEN 'delayed'
            WHEN epoch_us(kafka_ts) - epoch_us(ev) >= 0 THEN 'on_time'
            ELSE 'early' END AS lag_class,
       count(*) AS cnt
FROM lagged GROUP BY ALL
