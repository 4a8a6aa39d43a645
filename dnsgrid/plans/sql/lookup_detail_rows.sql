WITH /*ranges*/, /*dwd*/
SELECT * FROM dwd
WHERE client_ip IN (SELECT regexp_replace(address, '^\s+|\s+$', '', 'g') FROM watchlist WHERE kind = 'client')
