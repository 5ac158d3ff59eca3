"""Reports for managers and auditors."""
