SELECT * FROM ($gold_top_routes) AS routes("From", "To", "Trips", "Avg fare ($$)")
