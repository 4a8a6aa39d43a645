WITH /*ipv4_blocks*/
SELECT block_id, start_num, end_num, prefix, country, province, city, operator FROM ipv4_blocks
