"""Generic DataFrame operators: audits, repairs, dedup, imputation, grouping, similarity."""
