"""Tree ensembles: MLlib training, scoring, the model registry and run tracking."""
