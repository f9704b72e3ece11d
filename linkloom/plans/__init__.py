"""Query plan utilities shared by the operators: lineage truncation, skew joins, global ordering and iteration."""
