"""Writers for hourly-cost tables, CSV exports and lake tables."""
