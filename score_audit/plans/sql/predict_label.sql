-- Predicted label at 0.5; NULL or NaN scores give NULL.
SELECT *, CASE WHEN probability IS NULL OR isnan(probability) THEN NULL WHEN probability >= 0.5e0 THEN 1 ELSE 0 END AS predicted_label FROM payments
