"""DataFrame-in, DataFrame-out operators. None of them reads or writes storage."""
