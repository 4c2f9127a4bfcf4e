SELECT DISTINCT ON (application_id) application_id, loan_status, true AS is_reported
FROM loan_outcomes ORDER BY reported_at DESC, outcome_id DESC
