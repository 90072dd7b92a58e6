"""Detail rows and subtotals underlying the reports, for validating metrics and ad hoc analysis."""
