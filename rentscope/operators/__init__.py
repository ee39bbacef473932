"""DataFrame-to-DataFrame operators: KPI tables, versions, quality checks,
fleet, renter, calendar, estimate, network and demand analytics."""
