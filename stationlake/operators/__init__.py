"""DataFrame operators: staging, star schema, marts, checks, cells and twins."""
