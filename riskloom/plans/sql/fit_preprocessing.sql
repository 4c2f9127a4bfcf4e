-- uses: preprocessing
SELECT * EXCLUDE (feature_no) FROM preprocessing
