SELECT s.office, strftime(date_trunc('month', d.emission_date) + to_months(m.i::INT), '%Y-%m') AS month, count(*) AS in_use,
       sum(coalesce(f.kg, 0))::DOUBLE / 48 / 1000 AS amortised_t
FROM fact f JOIN staff s ON f.person_id = s.person_id JOIN day d ON f.date_id = d.date_id CROSS JOIN range(48) m(i)
WHERE f.kind = 'materiel_informatique'
GROUP BY s.office, month
