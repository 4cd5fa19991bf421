"""DataFrame operators: profiling, quantiles, cleaning, distributions, regression and scoring."""
