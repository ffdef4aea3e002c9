"""DuckDB reference SQL for the results of :mod:`kerbside.plans.traffic`."""

TRAFFIC_COUNT_SITES = """
SELECT DISTINCT latitude, longitude, '' AS a FROM traffic_counts
WHERE latitude BETWEEN 51.1 AND 51.2 AND longitude BETWEEN 0 AND 0.3
"""
