-- Valid scores. The aliases are the names that the metrics and percentiles relations read.
-- uses: decided
SELECT *, model_key AS grp, loan_status AS y, model_key AS feature, pd AS x FROM decided WHERE loan_status IN (0, 1)
