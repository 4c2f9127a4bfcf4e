-- uses: reference_profile
SELECT * FROM reference_profile
