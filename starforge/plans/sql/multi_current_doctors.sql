SELECT fullname AS doctor_name, count(*) AS current_versions,
       count(*) FILTER (WHERE specialty IS NULL) AS null_specialty_versions
FROM cur_doctor
GROUP BY fullname
HAVING count(*) >= 2
