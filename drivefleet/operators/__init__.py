"""DataFrame operators: row preparation, rates, fleet reports, lifetimes and checks."""
