-- uses: numeric_summary, percentiles(cells)
WITH ranges AS (
    SELECT feature, coalesce(abs(skewness) >= 2 AND q < max_value, false) AS clipped, min_value AS lo,
        if(clipped, q, max_value) AS hi
    FROM numeric_summary JOIN percentiles_cells USING (feature) WHERE pct = 99
), filled AS (
    SELECT feature, if(hi = lo, 0, least(39, floor((least(x, hi) - lo) * 40 / (hi - lo)))) AS bin_no, count(*) AS n
    FROM cells JOIN ranges USING (feature) WHERE x IS NOT NULL GROUP BY ALL
)
SELECT feature, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 40 AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / 40 AS upper_edge, coalesce(n, 0) AS row_count, clipped
FROM (SELECT *, unnest(range(if(hi = lo, 1, 40))) AS bin_no FROM ranges) LEFT JOIN filled USING (feature, bin_no)
