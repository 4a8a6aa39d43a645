rng_fields AS (
  SELECT string_split(line, '|') AS p FROM geo_ranges
),
rng_entries AS (
  SELECT
    CASE WHEN regexp_full_match(p[1], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND TRY_CAST(split_part(p[1], '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(p[1], '.', 2) AS BIGINT) <= 255
          AND TRY_CAST(split_part(p[1], '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(p[1], '.', 4) AS BIGINT) <= 255
         THEN TRY_CAST(split_part(p[1], '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(p[1], '.', 2) AS BIGINT) * 65536
            + TRY_CAST(split_part(p[1], '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(p[1], '.', 4) AS BIGINT) END AS start_num,
    CASE WHEN regexp_full_match(p[2], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND TRY_CAST(split_part(p[2], '.', 1) AS BIGINT) <= 255 AND TRY_CAST(split_part(p[2], '.', 2) AS BIGINT) <= 255
          AND TRY_CAST(split_part(p[2], '.', 3) AS BIGINT) <= 255 AND TRY_CAST(split_part(p[2], '.', 4) AS BIGINT) <= 255
         THEN TRY_CAST(split_part(p[2], '.', 1) AS BIGINT) * 16777216 + TRY_CAST(split_part(p[2], '.', 2) AS BIGINT) * 65536
            + TRY_CAST(split_part(p[2], '.', 3) AS BIGINT) * 256 + TRY_CAST(split_part(p[2], '.', 4) AS BIGINT) END AS end_num,
    p[3] AS country, p[5] AS province, p[6] AS city, p[7] AS operator,
    concat_ws('-', p[1], p[2], p[3], p[5], p[6], p[7]) AS member
  FROM rng_fields WHERE len(p) = 7
),
rng_unique AS (
  SELECT member, min(struct_pack(start_num, end_num, country, province, city, operator)) AS e
  FROM rng_entries WHERE start_num <= end_num GROUP BY member
),
rng_ordered AS (
  SELECT member, e.start_num AS start_num, e.end_num AS end_num, e.country AS country, e.province AS province,
         e.city AS city, e.operator AS operator,
         max(e.end_num) OVER (ORDER BY e.end_num, member ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM rng_unique
),
ranges AS (
  SELECT CASE WHEN prev_end IS NOT NULL AND start_num <= prev_end THEN prev_end + 1 ELSE start_num END AS start_num,
         end_num, country, province, city, operator
  FROM rng_ordered
  WHERE (CASE WHEN prev_end IS NOT NULL AND start_num <= prev_end THEN prev_end + 1 ELSE start_num END) <= end_num
)
