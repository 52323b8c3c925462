"""DataFrame-to-DataFrame operators: cleaning, zone enrichment, reports, profiles and statistics."""
