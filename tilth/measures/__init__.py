"""The 33 measures of the BI model, defined once and evaluated for report pages or ad hoc queries."""
