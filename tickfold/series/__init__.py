"""Consumer-facing views of the long table: pivoted, typed, forward-filled, aggregated or nested."""
