SELECT person_id, CASE WHEN count(DISTINCT office) = 1 THEN min(office) END AS office,
       CASE WHEN count(DISTINCT job) = 1 THEN min(job) END AS job,
       CASE WHEN count(DISTINCT birth_date) = 1 THEN min(birth_date) END AS birth_date, count(*) AS copies,
       (count(DISTINCT office) > 1)::INT + (count(DISTINCT job) > 1)::INT + (count(DISTINCT birth_date) > 1)::INT AS conflicts
FROM (
  SELECT person_id, nullif(upper(trim(office, ' ')), '') AS office,
         coalesce(CASE lower(trim(job, ' ')) WHEN 'business executive' THEN 'Business Executive' WHEN 'data engineer' THEN 'Data Engineer'
                  WHEN 'economist' THEN 'Economist' WHEN 'hrd' THEN 'HRD' END, nullif(lower(trim(job, ' ')), '')) AS job,
         CASE WHEN regexp_full_match(trim(birth_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(birth_date, ' '), '%Y-%m-%d')::DATE
              WHEN regexp_full_match(trim(birth_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(trim(birth_date, ' '), '%d/%m/%Y')::DATE END AS birth_date
  FROM personnel
)
GROUP BY person_id
