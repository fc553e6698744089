"""Table-level operators: report flattening, quality rules, totals, checks,
canonical loads and marts.  Every operator takes and returns DataFrames."""
