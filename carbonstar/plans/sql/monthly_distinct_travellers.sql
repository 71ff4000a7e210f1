SELECT strftime(d.emission_date, '%Y-%m') AS month, COUNT(*) AS trips, COUNT(DISTINCT f.person_id) AS travellers
FROM fact f JOIN day d ON f.date_id = d.date_id
WHERE f.kind = 'mission'
GROUP BY month
