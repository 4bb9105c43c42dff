SELECT * FROM ($gold_demand_by_hour)
