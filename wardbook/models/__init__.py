"""Statistical models of bed utilization and quality ratings."""
