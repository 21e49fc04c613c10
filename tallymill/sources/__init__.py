"""Readers that load stored ERP and CRM extracts into typed DataFrames."""
