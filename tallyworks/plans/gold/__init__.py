"""Stock ledger and catalogue backup jobs for a gold shop."""
