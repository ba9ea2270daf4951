"""Economic time series: fetching, loading, publishing and analysis."""
