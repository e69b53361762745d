"""Table operators: normalisation, classification, marts, reports, checks."""
