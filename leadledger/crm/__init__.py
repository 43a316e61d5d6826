"""Deduplicate CRM exports into one current row per lead and per touch."""
