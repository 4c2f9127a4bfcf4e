-- The percentiles 0 to 100 of x per feature. Their positions are worked out in integers.
-- uses: $input
WITH ordered AS (
    SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) - 1 AS place
    FROM $input WHERE x IS NOT NULL
), wanted AS (
    SELECT feature, pct, pct * last_place AS scaled, unnest([pct * last_place, pct * last_place + 99]) // 100 AS place
    FROM (SELECT feature, max(place) AS last_place FROM ordered GROUP BY feature), range(101) AS steps(pct)
)
SELECT feature, pct, min(x) + (scaled % 100) / 100 * (max(x) - min(x)) AS q
FROM wanted JOIN ordered USING (feature, place) GROUP BY feature, pct, scaled
