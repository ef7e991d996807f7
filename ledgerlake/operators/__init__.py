"""DataFrame-to-DataFrame operators: deduplication, cleaning, reports and analyses."""
