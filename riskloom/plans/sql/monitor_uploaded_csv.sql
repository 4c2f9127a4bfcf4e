-- uses: verdicts(uploaded)
SELECT batch AS upload_id, current_rows, alert_features, warning_features, pd_psi, monitoring_status,
    performance_status, roc_auc, brier, calibration_gap
FROM verdicts_uploaded
