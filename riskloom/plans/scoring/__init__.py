"""Batch risk scoring: input records, scorers, remote model responses and their evaluation."""
