"""Market statistics: distributions, the table booking t-test and the largest chains."""
