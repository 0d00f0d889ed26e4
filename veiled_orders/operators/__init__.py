"""DataFrame operators: de-identified views, the wide summary, reports, policy masking,
graph export, access filtering and data-quality checks."""
