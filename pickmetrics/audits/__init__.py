"""Data quality audits for the picks, master data, KPI history and exports."""
