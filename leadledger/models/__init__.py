"""Statistical models for lead quality, click-through rates, spend response and budgets."""
