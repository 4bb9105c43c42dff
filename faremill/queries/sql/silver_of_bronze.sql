-- The Silver that follows from `bronze` and `zones`.
SELECT * EXCLUDE (broken) FROM ($enrichment_of_bronze) WHERE len(broken) = 0
