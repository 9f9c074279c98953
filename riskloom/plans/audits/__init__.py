"""Data quality audits of the extracts: how null filling, outer joins and missing postings affect the features."""
