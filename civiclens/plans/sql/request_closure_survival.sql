WITH latest AS (
  SELECT request_id, arg_max(struct_pack(r := requested_at, c := closed_at, s := service_name), updated_at) AS v
  FROM service_requests GROUP BY 1),
lasting AS (
  SELECT v.s AS service_name, v.c IS NOT NULL AS closed,
         epoch_us(coalesce(v.c, (SELECT max(updated_at) FROM service_requests))) - epoch_us(v.r) AS us
  FROM latest),
hourly AS (
  SELECT service_name, us // 3600000000 AS h, count(*) FILTER (closed) AS d, count(*) AS n
  FROM lasting WHERE us >= 0 GROUP BY ALL),
risk AS (SELECT *, sum(n) OVER (PARTITION BY service_name ORDER BY h DESC) AS r FROM hourly),
marks AS (SELECT CAST(unnest([1, 7, 30, 90, 365]) AS INTEGER) AS days)
SELECT service_name, days, coalesce(product(1 - d / r) FILTER (d > 0 AND h < 24 * days), 1) AS open_share,
       CAST(coalesce(sum(n) FILTER (h >= 24 * days), 0) AS BIGINT) AS at_risk
FROM risk CROSS JOIN marks GROUP BY 1, 2
