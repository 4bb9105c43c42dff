"""Statistical models of trips.

Each model first aggregates the trips into sufficient statistics or weighted cells. Solvers run
only on those aggregates, so iterations never rescan the trips.
"""
