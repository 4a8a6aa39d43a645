blk_split AS (
  SELECT *, string_split(regexp_replace(cidr, '^\s+|\s+$', '', 'g'), '/') AS parts FROM cidr_blocks
),
blk_parsed AS (
  SELECT *, parts[1] AS addr,
         CASE WHEN len(parts) = 2 AND regexp_full_match(parts[2], '[0-9]+') THEN TRY_CAST(parts[2] AS INTEGER) END AS prefix
  FROM blk_split
),
blk_num AS (
  SELECT *, CASE WHEN regexp_full_match(addr, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND TRY_CAST(split_part(addr, '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(addr, '.', 2) AS BIGINT) <= 255 AND TRY_CAST(split_part(addr, '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(addr, '.', 4) AS BIGINT) <= 255 THEN TRY_CAST(split_part(addr, '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(addr, '.', 2) AS BIGINT) * 65536 + TRY_CAST(split_part(addr, '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(addr, '.', 4) AS BIGINT) END AS num FROM blk_parsed
),
ipv4_blocks AS (
  SELECT block_id, cidr, prefix, country, province, city, operator,
         (num >> (32 - prefix)) << (32 - prefix) AS start_num,
         ((num >> (32 - prefix)) << (32 - prefix)) + (CAST(1 AS BIGINT) << (32 - prefix)) - 1 AS end_num
  FROM blk_num WHERE num IS NOT NULL AND prefix IS NOT NULL AND prefix <= 32
)
