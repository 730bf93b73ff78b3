, person AS (
    SELECT patientid AS id, birthdate AS birth,
        nullif(lower(trim(regexp_replace(fullname, '[ \t\r\n]+', ' ', 'g'))), '') AS name,
        CASE WHEN regexp_matches(phone, '[^ \t\r\n]') THEN phone END AS phone,
        CASE WHEN regexp_matches(email, '[^ \t\r\n]') THEN lower(email) END AS email
    FROM patients
)
, link AS (
    SELECT a.id AS a, b.id AS b FROM person a JOIN person b ON a.name = b.name
    WHERE a.birth = b.birth OR ((a.birth IS NULL OR b.birth IS NULL) AND (a.phone = b.phone OR a.email = b.email))
)
, member AS (
    SELECT id, least(id, min(other)) AS person_id
    FROM (
        WITH RECURSIVE reach AS (
            SELECT id, id AS other FROM person
            UNION
            SELECT r.id, l.b FROM reach r JOIN link l ON l.a = r.other
        )
        SELECT * FROM reach
    )
    GROUP BY id
)
SELECT m.id AS patientid, m.person_id, count(*) OVER same AS person_rows, s.birthdates
FROM member m
JOIN (SELECT person_id, count(DISTINCT birth) AS birthdates FROM member JOIN person USING (id) GROUP BY person_id) s
    USING (person_id)
WINDOW same AS (PARTITION BY m.person_id)
