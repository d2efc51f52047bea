-- The outcome feed without repeated deliveries.
SELECT DISTINCT * FROM prediction_outcomes
