"""DataFrame -> DataFrame operators: cleaning, profiling, star building, checks, measures, reports."""
