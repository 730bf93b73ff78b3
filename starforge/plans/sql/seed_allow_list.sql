SELECT specialty FROM allowed
