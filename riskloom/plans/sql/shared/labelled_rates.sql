-- uses: cells
SELECT feature, x, y FROM cells WHERE feature = 'loan_int_rate' AND y IN (0, 1) AND x IS NOT NULL
