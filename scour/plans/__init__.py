"""Cleaning passes and reports of the three data sets: household income, the
country-year life expectancy panel, and golf courses with hole-by-hole scores."""
