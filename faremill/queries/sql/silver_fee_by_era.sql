SELECT congestion_era, round(sum(round(cbd_congestion_fee * 1e6)) / 1e6 / count(*), 3) AS avg_fee
FROM ($silver_build)
GROUP BY ALL
