SELECT pickup_borough, pickup_zone, trips_pct_change,
    printf('%+.1f%%', round(trips_pct_change, 1) + 0) AS change_text
FROM ($impact_by_zone)
