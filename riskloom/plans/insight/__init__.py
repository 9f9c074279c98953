"""Analyses of alerted accounts to support feature and rule selection, plus input drift monitoring."""
