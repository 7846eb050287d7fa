"""DataFrame-to-DataFrame operators: parsing, pricing, star schema, reports and checks."""
