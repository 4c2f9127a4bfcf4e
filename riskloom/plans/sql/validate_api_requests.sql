-- uses: request_verdicts
SELECT request_id, status, applicant_count, bad_applicants FROM request_verdicts
