"""DuckDB reference query for the rule-based risk score."""

RULE_RISK_SCORE = """
    SELECT customer_id, least(0.85,
          CASE contract_type WHEN 'Month-to-month' THEN 0.25 WHEN 'One year' THEN 0.05 ELSE 0 END
        + CASE WHEN tenure_months < 6 THEN 0.15 WHEN tenure_months < 12 THEN 0.08 ELSE 0 END
        + CASE WHEN NOT isfinite(monthly_charges) THEN 0 WHEN monthly_charges > 80 THEN 0.10
               WHEN monthly_charges > 60 THEN 0.05 ELSE 0 END
        + if(online_security = 'No' AND tech_support = 'No', 0.08, 0)
        + if(payment_method = 'Electronic check', 0.06, 0)
        + if(internet_service = 'Fiber optic', 0.05, 0))::DOUBLE AS risk_score
    FROM customers"""
