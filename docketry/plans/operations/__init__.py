"""Service operations jobs: settings, traffic, traces and logs."""
