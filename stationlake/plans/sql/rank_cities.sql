, daily AS (
  SELECT o.city_id, o.date_key,
    round(CAST(sum(CAST(o.pm2_5 AS DECIMAL(18,4))) AS DOUBLE) / count(o.pm2_5) * 100) / 100 AS avg_pm2_5
  FROM observed o GROUP BY o.city_id, o.date_key
),
per_name AS (
  SELECT c.city_name,
    round(CAST(sum(CAST(d.avg_pm2_5 AS DECIMAL(18,4))) AS DOUBLE) / count(d.avg_pm2_5) * 10) / 10 AS avg_pm2_5
  FROM daily d JOIN cities c ON c.city_id = d.city_id GROUP BY c.city_name
)
SELECT city_name, avg_pm2_5,
  row_number() OVER (ORDER BY avg_pm2_5 DESC NULLS LAST, city_name ASC) AS rank
FROM per_name
