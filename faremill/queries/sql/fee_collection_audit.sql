SELECT vendor_id, pickup_month, count(*) AS trips, count(*) FILTER (liable) AS liable_trips,
    count(*) FILTER (liable AND cbd_congestion_fee <= 0) AS unbilled_trips,
    count(*) FILTER (NOT liable AND cbd_congestion_fee > 0) AS overbilled_trips,
    sum(cbd_congestion_fee) AS fee_total,
    unbilled_trips * avg(cbd_congestion_fee) FILTER (cbd_congestion_fee > 0) AS missed_fees
FROM ($trips_with_liability)
WHERE congestion_era = 'after'
GROUP BY vendor_id, pickup_month
