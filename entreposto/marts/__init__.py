"""Reports and dashboards, implemented as DataFrame transformations."""
