SELECT row_number() OVER (ORDER BY total_revenue DESC, pickup_borough, congestion_era)::INT
    AS row_no, *
FROM ($gold_revenue_by_borough)
