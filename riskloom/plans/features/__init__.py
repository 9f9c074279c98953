"""The labelled account feature table and its customer-level, monthly, pre-alert and incremental variants."""
