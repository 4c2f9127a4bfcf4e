-- uses: scored(feed)
SELECT portfolio_id, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 30 AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / 30 AS upper_edge,
    count(*) FILTER (bin_no = if(hi = lo, 0, least(29, floor((pd - lo) * 30 / (hi - lo))))) AS row_count
FROM scored_feed
JOIN (
    SELECT portfolio_id, min(pd) AS lo, max(pd) AS hi, unnest(range(if(min(pd) = max(pd), 1, 30))) AS bin_no
    FROM scored_feed GROUP BY portfolio_id
) USING (portfolio_id)
GROUP BY portfolio_id, bin_no, lo, hi
