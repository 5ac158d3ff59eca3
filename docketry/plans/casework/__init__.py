"""Case worker views: the dashboard, the work queue and case details."""
