"""General table operators: relational helpers, keyed sinks, graphs and matrices."""
