"""Multi-step plans: the lake layout, incremental refresh, history, layout rewrites and
the nightly batch."""
