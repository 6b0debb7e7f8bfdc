"""DataFrame operators: customer and order cleaning, rate joins, quality checks."""
