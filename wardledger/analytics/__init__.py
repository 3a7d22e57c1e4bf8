"""Single-hospital analytics beyond the management report: accounts, visits, trends and billing marts."""
