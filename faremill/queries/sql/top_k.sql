SELECT pickup_zone, count(*) AS trips
FROM ($silver_build)
GROUP BY ALL
ORDER BY trips DESC, pickup_zone NULLS LAST
LIMIT 20
