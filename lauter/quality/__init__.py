"""Data quality: audits, profiles, validation rules, quarantine and drift alerts."""
