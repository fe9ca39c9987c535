"""Field data analysis: visitor countries and real-user paint times."""
