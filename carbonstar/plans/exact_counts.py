"""Exact counterparts of the sketch-based reports, as reference SQL.

The sketch reports return estimates; these statements give the exact values
the estimates are checked against.
"""

DISTINCT_TRAVELLERS_EXACT = """
SELECT s.office, strftime(d.emission_date, '%Y-%m') AS month, COUNT(DISTINCT f.person_id) AS travellers
FROM fact f JOIN staff s ON f.person_id = s.person_id JOIN day d ON f.date_id = d.date_id
WHERE f.kind = 'mission' AND s.office IN {LISTED_OFFICES}
GROUP BY s.office, month
"""

DISTINCT_DESTINATIONS_EXACT = """
SELECT s.office, CAST(year(d.emission_date) AS INTEGER) AS year, COUNT(DISTINCT m.destination) AS destinations
FROM fact f JOIN staff s ON f.person_id = s.person_id JOIN trip m ON f.emission_id = m.mission_id
JOIN day d ON f.date_id = d.date_id
WHERE f.kind = 'mission' AND s.office IN {LISTED_OFFICES}
GROUP BY s.office, year
"""

DESTINATION_TRIPS_EXACT = """
SELECT m.destination, COUNT(*) AS trips
FROM fact f JOIN trip m ON f.emission_id = m.mission_id
WHERE f.kind = 'mission' AND m.destination IS NOT NULL
GROUP BY m.destination
"""

MISSION_KG_VALUES = """
SELECT m.mission_type, CAST(f.kg AS DOUBLE) AS kg
FROM fact f JOIN trip m ON f.emission_id = m.mission_id
WHERE f.kind = 'mission' AND f.kg IS NOT NULL
"""
