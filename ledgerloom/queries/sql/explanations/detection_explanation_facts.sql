-- Without the explanation, whose wording is free where no model gave it.
SELECT company_id, month, metric_name, detection_reason,
       coalesce((round_even(round(yoy_pct * 10, 8), 0) / 10)::DECIMAL(38, 1) || '%', 'N/A') AS yoy_text,
       coalesce((round_even(round(rolling_pct * 10, 8), 0) / 10)::DECIMAL(38, 1) || '%', 'N/A') AS rolling_text,
       coalesce((round_even(round(zscore * 100, 8), 0) / 100)::DECIMAL(38, 2)::VARCHAR, 'N/A') AS zscore_text,
       if(stripped IS NULL, 'rule', 'model') AS source, stripped AS model_text
FROM {{detect_anomalies}}
LEFT JOIN (FROM {{stripped_replies}} WHERE kind = 'detection' AND is_latest) USING (company_id, month, metric_name)
