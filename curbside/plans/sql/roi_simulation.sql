-- Diminishing-returns relief estimate and officers per hotspot.
WITH w AS (
  SELECT *, CASE WHEN ln(1 + max(violation_count) OVER ()) > 0
    THEN ln(1 + violation_count) / ln(1 + max(violation_count) OVER ()) * CII * junction_multiplier ELSE 0.0 END AS w
  FROM cii
)
SELECT cluster_id, junction_name, violation_count, CII,
  CASE WHEN max(w) OVER () > 0 THEN round_even(45.0 * w / max(w) OVER () * 10, 0) / 10 ELSE 0.0 END AS expected_relief_pct,
  CAST(least(10, ceil(violation_count / 2000)) AS INTEGER) AS officers_required, true AS is_estimated_metric
FROM w
