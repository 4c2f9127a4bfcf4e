-- uses: verdicts(requested)
SELECT batch AS request_id, current_rows, alert_features, warning_features, pd_psi, monitoring_status,
    performance_status, roc_auc, brier, calibration_gap
FROM verdicts_requested WHERE batch IN (SELECT request_id FROM api_requests WHERE route = 'monitoring_analyze')
