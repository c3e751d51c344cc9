"""The two-model uplift scorer, its base learners, and tools for model validation and inspection."""
