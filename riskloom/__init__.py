"""PySpark jobs for account-risk features, scoring and monitoring at a retail bank."""
