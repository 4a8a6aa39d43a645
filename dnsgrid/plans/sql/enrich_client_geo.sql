WITH /*ranges*/, /*dwd*/
SELECT * FROM dwd
