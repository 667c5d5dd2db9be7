"""DataFrame operators: event feeds, payload extraction, time series and summaries."""
