-- uses: drift(whole_feed)
SELECT * EXCLUDE (batch, current_rows, is_input) FROM drift_whole_feed WHERE is_input
