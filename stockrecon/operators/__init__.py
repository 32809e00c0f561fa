"""DataFrame-to-DataFrame operators of the reconciliation: cleaning, classification,
reconciliation, residuals, withdrawals, allocation and audits."""
