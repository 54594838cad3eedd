"""Generic DataFrame operators: data-quality rules, relational helpers, profiles, sketches."""
