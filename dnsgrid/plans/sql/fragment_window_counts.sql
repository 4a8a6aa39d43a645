win_events AS (
  SELECT client_ip, epoch(try_strptime(time, '%Y%m%d%H%M%S')) AS s
  FROM pipe_records WHERE suffix(domain, 'com') AND regexp_full_match(time, '[0-9]{14}')
),
win_rows AS (
  SELECT client_ip, CAST(floor(s / 30) * 30 AS BIGINT) - k * 30 AS ws
  FROM win_events, range(0, 4) AS t(k) WHERE s IS NOT NULL
),
window_counts AS (
  SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 120) * 1000000) AS window_end,
         client_ip, count(*) AS cnt
  FROM win_rows GROUP BY ws, client_ip
)
