"""Bounded-size sketches and summaries: distinct counts, quantiles and heavy-hitter counterparties."""
