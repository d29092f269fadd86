"""DataFrame operators: schema alignment, cleaning, marts, profiles, checks."""
