-- Enforcement priority ranking with recommendations.
SELECT * FROM epi
