"""DataFrame-to-DataFrame operators: cleaning, auditing, warehouse, reports, RFM, baskets."""
