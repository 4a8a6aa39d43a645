WITH /*ranges*/
SELECT start_num, end_num, country, province, city, operator FROM ranges
