"""Feature store: feature view definitions, the offline history and the online snapshot used for serving."""
