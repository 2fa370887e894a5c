"""Generic warehouse operators: keys, dimensions, facts, star queries, drill-across, history, checks."""
