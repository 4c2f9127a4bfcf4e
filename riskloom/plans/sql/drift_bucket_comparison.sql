-- uses: compared(whole_feed)
SELECT feature, bucket, reference_share, current_share, psi_term FROM compared_whole_feed
