WITH /*ranges*/, /*dwd*/
SELECT * FROM dwd_full WHERE year = '2026' AND month = '03' AND day = '01'
