-- uses: scored($input)
SELECT batch AS grp, pd, loan_status AS y FROM scored_$input WHERE is_reported
