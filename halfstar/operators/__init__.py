"""DataFrame operators: cleaning, splitting, the additive model and reports."""
