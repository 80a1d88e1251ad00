"""DataFrame-to-DataFrame operators: window aggregations, historical
questions, rollups, metric queries and alert feeds."""
