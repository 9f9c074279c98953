"""In-house Spark ML models trained on the full dataset: account risk, transaction risk, segments and anomalies."""
