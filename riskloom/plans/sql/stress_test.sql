-- uses: scored(stressed)
WITH figures AS (
    SELECT scenario, avg(pd) AS mean_pd, median(pd) AS median_pd, avg(credit_score) AS mean_score,
        avg((decision = 'APPROVE')::INT) AS approval_rate, avg((decision = 'MANUAL_REVIEW')::INT) AS review_rate,
        avg((decision = 'REJECT')::INT) AS rejection_rate, avg((risk_grade = 'A')::INT) AS share_a,
        avg((risk_grade = 'B')::INT) AS share_b, avg((risk_grade = 'C')::INT) AS share_c,
        avg((risk_grade = 'D')::INT) AS share_d, avg((risk_grade = 'E')::INT) AS share_e
    FROM scored_stressed GROUP BY scenario
)
SELECT own.*, own.mean_pd - base.mean_pd AS delta_mean_pd, own.mean_score - base.mean_score AS delta_mean_score,
    own.approval_rate - base.approval_rate AS delta_approval_rate,
    own.rejection_rate - base.rejection_rate AS delta_rejection_rate, delta_mean_pd < -0.02 AS is_suspicious
FROM figures own, figures base WHERE base.scenario = 'baseline'
