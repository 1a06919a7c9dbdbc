"""Per-series models fitted for every series at once."""
