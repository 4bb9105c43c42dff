SELECT row_number() OVER (ORDER BY count(*) DESC, pickup_borough NULLS LAST)::INT AS place,
    pickup_borough, count(*) AS trips
FROM ($silver_build)
GROUP BY pickup_borough
QUALIFY place <= 5
