-- uses: drift(months)
SELECT batch AS month_start, feature, current_rows, psi, status FROM drift_months
