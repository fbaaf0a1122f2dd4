"""Email marketing analytics: funnels, list growth, list hygiene, audiences and open propensity."""
