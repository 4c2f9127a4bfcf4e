-- Every non-null string cell, trimmed of Unicode white space and lower-cased.
SELECT column_name, raw, regexp_replace(raw, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trimmed,
    lower(trimmed) AS token,
    token IN ('', '-', '?', 'missing', 'n/a', 'na', 'nan', 'none', 'null', 'unknown') AS stands_in
FROM loan_applicants UNPIVOT (raw FOR column_name IN (client_id, person_home_ownership, loan_intent, loan_grade,
    cb_person_default_on_file, gender, marital_status, education_level, country, state, city, employment_type))
