"""The management report: registrations, payers, services, revenue and repeat visits.

The topic modules compute metrics from `BillingTables`, for one hospital or multiple sites at once.
`sections` defines each result's title and sort order, and `bundle` writes them as a single report.
"""
