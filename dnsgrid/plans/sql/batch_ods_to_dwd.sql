WITH /*ranges*/, /*dwd*/
SELECT * FROM dwd_full
