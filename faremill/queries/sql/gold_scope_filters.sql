SELECT count(*) FILTER (pickup_borough = 'Manhattan') AS gold_congestion_impact,
    count(*) AS gold_demand_by_hour,
    count(pickup_borough) AS gold_revenue_by_borough,
    count(pickup_zone || dropoff_zone) AS gold_top_routes
FROM ($silver_build)
